"""Plain-Python versions of the parsing and enrichment rules, used to check the Spark jobs row by row.

They work on a handful of rows with the standard library only (re, ipaddress,
json, csv, hashlib), independently of the Spark expressions.
"""

from __future__ import annotations

import base64
import calendar
import csv
import datetime as dt
import hashlib
import io
import ipaddress
import json
import re
import struct

import pyarrow.parquet as pq

HEADER = re.compile(r"^<([0-9]{1,3})>(?:1 (\S+) (\S+) \S+ \S+ \S+ (?:-|(?:\[[^\]]*\])+)(?: |$)"
                    r"|([A-Z][a-z]{2}) {1,2}([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+)(?: |$)|)")
PAIR = re.compile(r'(?<!\S)([^\s="]+)=("[^"]*"?|\S*)')


def rows(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()


def envelope(raw: str) -> dict:
    m = HEADER.match(raw or "")
    if not m:
        return {"priority": None, "host": None, "message": raw}
    host = None
    if m.group(3) is not None:
        host = None if m.group(3) == "-" else m.group(3)
    elif m.group(4) is not None:
        host = m.group(9)
    return {"priority": int(m.group(1)), "host": host, "message": raw[m.end():]}


def unquote(v: str) -> str:
    if v.startswith('"'):
        v = v[1:]
        if v.endswith('"'):
            v = v[:-1]
    return v


def kv(message: str) -> dict:
    out: dict = {}
    for m in PAIR.finditer(message or ""):
        out.pop(m.group(1), None)
        out[m.group(1)] = unquote(m.group(2))
    return out


def fields(raw: str) -> dict:
    return kv(envelope(raw)["message"])


def ip(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9.]+", text) or ":" in text:
        try:
            return ipaddress.ip_address(text) if "%" not in text else None
        except ValueError:
            return None
    return None


CLASSES = [
    ("private", ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7"]),
    ("loopback", ["127.0.0.0/8", "::1/128"]),
    ("link_local", ["169.254.0.0/16", "fe80::/10"]),
    ("multicast", ["224.0.0.0/4", "ff00::/8"]),
    ("carrier_nat", ["100.64.0.0/10"]),
    ("documentation", ["192.0.0.0/24", "192.0.2.0/24", "198.51.100.0/24", "203.0.113.0/24", "2001:db8::/32"]),
    ("reserved", ["240.0.0.0/4", "2001::/23", "4000::/2"]),
    ("discard", ["100::/64"]),
    ("6to4_tunnel", ["2002::/16"]),
    ("ipv4_mapped", ["::ffff:0:0/96"]),
    ("unspecified", ["::/128"]),
    ("ipv4_translated", ["::ffff:0:0:0/96"]),
]


def ip_class(text):
    a = ip(text)
    if a is None:
        return None
    for name, nets in CLASSES:
        for n in nets:
            net = ipaddress.ip_network(n)
            if net.version == a.version and a in net:
                return name
    return "public"


def internal(text):
    c = ip_class(text)
    return None if c is None else c in ("private", "loopback", "link_local", "multicast", "carrier_nat")


def locality(text):
    a = ip(text)
    if a is None or a.version != 4:
        return None
    for name, nets in [("private", ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]), ("loopback", ["127.0.0.0/8"]),
                       ("link-local", ["169.254.0.0/16"]), ("multicast", ["224.0.0.0/4"])]:
        if any(a in ipaddress.ip_network(n) for n in nets):
            return name
    return "public"


def to_long(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(1 << 63) <= n < (1 << 63) else None


def community_id(src, dst, proto, sport, dport):
    a, b = ip(src), ip(dst)
    if a is None or b is None or a.version != b.version or proto is None or not 0 <= proto <= 255:
        return None
    ports = proto in (6, 17, 132)
    if proto in (1, 58):
        return None
    if ports and (sport is None or dport is None or not 0 <= sport <= 65535 or not 0 <= dport <= 65535):
        return None
    s, d = a.packed, b.packed
    sp, dp = (sport, dport) if ports else (0, 0)
    if (s, sp) > (d, dp):
        s, d, sp, dp = d, s, dp, sp
    data = struct.pack("!H", 0) + s + d + struct.pack("!BB", proto, 0)
    if ports:
        data += struct.pack("!HH", sp, dp)
    return "1:" + base64.b64encode(hashlib.sha1(data).digest()).decode()


def event_time(f: dict):
    d, t, z = f.get("date"), f.get("time"), f.get("tz")
    zone = z if z is not None else "-0500"
    if d is None or t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) or \
            not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", t) or not re.fullmatch(r"[+-][0-9]{4}", zone):
        return None
    try:
        local = dt.datetime.fromisoformat(f"{d}T{t}")
    except ValueError:
        return None
    sign = -1 if zone[0] == "-" else 1
    return local - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[3:5]))


def week_of(d: dt.date) -> str:
    return d.strftime("%W")


def panos_record(raw: str):
    rec = re.sub(r"^<[0-9]{1,3}>[A-Z][a-z]{2} {1,2}[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} \S+ ", "", raw)
    cells = next(csv.reader(io.StringIO(rec), doublequote=True))
    if cells and cells[0] == "1":
        cells = cells[1:]
    return cells


def json_fields(body: str):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if isinstance(v, str):
            out[k] = v
        elif v is None:
            out[k] = None
        else:
            out[k] = json.dumps(v) if not isinstance(v, bool) else ("true" if v else "false")
    return out


def timegm(t: dt.datetime) -> int:
    return calendar.timegm(t.timetuple())


def cef(raw: str):
    """(header fields, extension dict) of a CEF record, or None without 'CEF:'."""
    pos = raw.find("CEF:")
    if pos < 0:
        return None
    rec = raw[pos + 4:]
    fields, cur, i = [], "", 0
    while len(fields) < 7 and i < len(rec):
        ch = rec[i]
        if ch == "\\" and i + 1 < len(rec):
            cur += rec[i:i + 2]
            i += 2
            continue
        if ch == "|":
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    if len(fields) < 7:
        return None
    ext = rec[i:]
    out = {}
    keys = list(re.finditer(r"(?:^|(?<=\s))([A-Za-z0-9]+)=", ext))
    starts = []
    for m in keys:
        # a key= preceded by an escaped context belongs to the value
        if m.start() > 0 and ext[m.start() - 1] == "\\":
            continue
        starts.append(m)
    for j, m in enumerate(starts):
        end = starts[j + 1].start() if j + 1 < len(starts) else len(ext)
        val = ext[m.end():end].rstrip()
        out[m.group(1)] = re.sub(r"\\([\\=|])", r"\1", val)
    unesc = [re.sub(r"\\([\\=|])", r"\1", f) for f in fields]
    return unesc, out


def adc_fields(body: str) -> dict:
    out = {}
    for item in re.findall(r'(?:[^,"]|"[^"]*"?)+', body):
        if "=" in item:
            k, v = item.split("=", 1)
            out.pop(k, None)
            out[k] = v.replace('"', "")
    return out


def edr_fields(body: str) -> dict:
    out = {}
    for item in body.split(";"):
        if ":" in item:
            k, v = item.split(":", 1)
            k, v = k.strip(), v.strip()
            out.pop(k, None)
            out[k] = v
    return out
