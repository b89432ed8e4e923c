"""FortiGate parsing and enrichment on hand-written lines (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
import base64
import ipaddress
import socket
import struct

import pytest
from conftest import raw_frame
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.flow import community_id
from emberwall.operators import enrich, event_rows
from emberwall.operators.fortigate import fortigate_events

GOLDEN = ('<189>1 2024-01-01T05:00:07Z fw-1 - - - - logid="0000000013" type="traffic" subtype="forward" vd="root" '
          'tz="-0500" srcip=10.1.2.3 srcport=50000 dstip=8.8.8.8 dstport=443 proto=6 action="close" policyid=7 '
          'policytype="policy" policyname="lan to wan" sessionid=42 duration=3 sentbyte=100 rcvdbyte=900')


def test_golden_traffic_line(spark):
    ev = fortigate_events(raw_frame(spark, [GOLDEN]))
    r = enrich.event_classes(ev).first()
    assert (r.priority, r.facility, r.severity) == (189, 23, 5)
    assert r.host == "fw-1"
    assert r.header_time == dt.datetime(2024, 1, 1, 5, 0, 7)
    assert r.direction == "outbound"
    assert r.network_bytes == 1000 and r.network_packets is None
    assert r.duration_ns == 3_000_000_000
    assert r.rule_id_name == "7 - lan to wan"
    assert r.types == ["connection", "allowed", "end"]
    assert r.category == "network" and r.kind == "event"
    assert r.dataset == "fortinet.fortigate.traffic.forward"


def test_quotes_repeats_and_truncation(spark):
    lines = [
        '<189>date=2024-01-01 time=19:30:00 type="utm" msg="a b=c, d" k=1 k=2 empty="" url="https://x/y?q=1"',
        '<189>type=traffic note="never closed here',
        'no envelope type=event',
        '',
    ]
    rows = fortigate_events(raw_frame(spark, lines)).select("fields", "priority", "message").collect()
    f0 = rows[0].fields
    assert f0["msg"] == "a b=c, d" and f0["k"] == "2" and f0["empty"] == "" and f0["url"] == "https://x/y?q=1"
    assert rows[1].fields["note"] == "never closed here"
    assert rows[2].priority is None and rows[2].message == "no envelope type=event"
    assert rows[2].fields["type"] == "event"
    assert rows[3].fields == {}


def test_typed_fields_agree_with_the_field_map(spark):
    # made up for the test: text between pairs, and characters that mean something to JSON or in a pattern
    values = ['a"b', "it's", "back\\slash", "\\u0027", "$1", "{x:1,}", '"two words"glued=1', '"', '""', "", "é=ü", '"open to the end']
    lines = [f"<189>\x0b noise ==  \x0b action={v}\x0bx y=1 user=u{i}\tuser='{i}" for i, v in enumerate(values)]
    rows = fortigate_events(raw_frame(spark, lines)).select("fields", "action", "user", "raw").collect()
    assert len(rows) == len(values)
    for row in rows:
        assert (row.action, row.user) == (row.fields.get("action"), row.fields.get("user"))
    assert {r.action for r in rows} >= {'a"b', "it's", "back\\slash", "\\u0027", "$1", "{x:1,}", "two words", "", "é=ü"}


def test_event_time_default_zone_and_calendar(spark):
    from emberwall.functions.times import local_calendar

    ev = fortigate_events(raw_frame(spark, ['<189>date=2024-01-01 time=19:30:00 type=event']))
    cal = local_calendar(F.col("date"), F.col("time"))
    r = ev.select("event_time", "tz_defaulted", *[cal[k].alias(k) for k in
                                                  ["local_hour", "local_weekday", "local_week"]]).first()
    assert r.event_time == dt.datetime(2024, 1, 2, 0, 30)
    assert r.tz_defaulted is True
    assert (r.local_hour, r.local_weekday, r.local_week) == ("19", "Monday", "01")


def test_week_number_matches_strftime(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i * 37) for i in range(30)] + [dt.date(2023, 1, 1)]
    df = spark.createDataFrame([(d.isoformat(),) for d in days], "d string")
    from emberwall.functions.times import local_calendar

    cal = local_calendar(F.col("d"), F.lit("00:00:00"))
    got = [r.w for r in df.select(cal["local_week"].alias("w")).collect()]
    assert got == [d.strftime("%W") for d in days]


def test_bad_numbers_are_null(spark):
    ev = fortigate_events(raw_frame(spark, ['<189>type=traffic srcport=abc sentbyte=5']))
    r = ev.first()
    assert r.srcport_n is None and r.network_bytes is None and r.sentbyte_n == 5


ADDRESS_CASES = {
    "172.31.255.255": "private", "172.32.0.0": "public", "100.64.0.1": "carrier_nat", "192.0.2.1": "documentation",
    "255.255.255.255": "reserved", "0.0.0.0": "public", "fd00::1": "private", "::": "unspecified",
    "::ffff:1.2.3.4": "ipv4_mapped", "2002::1": "6to4_tunnel", "N/A": None, "::1": "loopback",
    "fe80::1": "link_local", "ff02::1": "multicast", "2001:db8::5": "documentation", "100::1": "discard",
    "127.0.0.1": "loopback", "169.254.1.1": "link_local", "224.0.0.251": "multicast", "8.8.8.8": "public",
}


def test_address_classes(spark):
    df = spark.createDataFrame([(k,) for k in ADDRESS_CASES], "ip string")
    keyed = ipf.add_ip_keys(df, {"a": "ip"})
    got = {r.ip: r.c for r in keyed.select("ip", ipf.ip_class_from_key(F.col("a_hex"), F.col("a_fam")).alias("c"))
           .collect()}
    assert got == ADDRESS_CASES


def test_internal_flags(spark):
    df = spark.createDataFrame([("100.64.0.1",), ("192.0.2.1",), ("10.0.0.1",), ("8.8.8.8",), ("N/A",)], "ip string")
    got = {r.ip: r.i for r in df.select("ip", ipf.is_internal("ip").alias("i")).collect()}
    assert got == {"100.64.0.1": True, "192.0.2.1": False, "10.0.0.1": True, "8.8.8.8": False, "N/A": None}


def test_hex_keys_match_ipaddress(spark):
    import random

    rnd = random.Random(5)
    texts = []
    for _ in range(200):
        v4 = ipaddress.IPv4Address(rnd.getrandbits(32))
        v6 = ipaddress.IPv6Address(rnd.getrandbits(128) & ~((1 << rnd.choice([0, 32, 64, 96])) - 1))
        texts += [str(v4), str(v6), v6.exploded]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = {r.ip: (r.a_fam, r.a_hex) for r in ipf.add_ip_keys(df, {"a": "ip"}).collect()}
    for t in texts:
        a = ipaddress.ip_address(t)
        width = 8 if a.version == 4 else 32
        assert got[t] == (a.version, format(int(a), f"0{width}x")), t


def _community_id(src, dst, proto, sport, dport):
    def pack(ip):
        a = ipaddress.ip_address(ip)
        return socket.inet_pton(socket.AF_INET if a.version == 4 else socket.AF_INET6, ip)

    s, d = pack(src), pack(dst)
    if (s, sport) > (d, dport):
        s, d, sport, dport = d, s, dport, sport
    data = struct.pack("!H", 0) + s + d + struct.pack("!BB", proto, 0) + struct.pack("!HH", sport, dport)
    return "1:" + base64.b64encode(hashlib.sha1(data).digest()).decode()


def test_community_id_known_value_and_symmetry(spark):
    rows = [("128.232.110.120", "66.35.250.204", 6, 34855, 80), ("66.35.250.204", "128.232.110.120", 6, 80, 34855),
            ("fd00::1", "2001:db8::2", 17, 53, 5353), ("10.0.0.1", "10.0.0.1", 6, 9, 8)]
    df = spark.createDataFrame(rows, "s string, d string, p long, sp long, dp long")
    got = [r.c for r in df.select(community_id(F.col("s"), F.col("d"), F.col("p"), F.col("sp"), F.col("dp"))
                                  .alias("c")).collect()]
    assert got[0] == "1:LQU9qZlK+B5F3KDmev6m5PMibrg=" == got[1]
    assert got[2] == _community_id("fd00::1", "2001:db8::2", 17, 53, 5353)
    assert got[3] == _community_id("10.0.0.1", "10.0.0.1", 6, 9, 8)


def test_community_id_needs_ports_for_tcp(spark):
    df = spark.createDataFrame([("10.0.0.1", "10.0.0.2", 6, None, 80), ("10.0.0.1", "10.0.0.2", 47, None, None)],
                               "s string, d string, p long, sp long, dp long")
    got = [r.c for r in df.select(community_id(F.col("s"), F.col("d"), F.col("p"), F.col("sp"), F.col("dp"))
                                  .alias("c")).collect()]
    assert got[0] is None and got[1] is not None


@pytest.mark.parametrize("text,expected", [
    ("host june addr 10.0.0.212 seen", "10.0.0.212"), ("N/A", None), ("a 999.1.1.1 b 1.2.3.4", "1.2.3.4"),
    ("x fd00::5 then 10.1.1.1", "fd00::5"), ("v1.2.3.4.5 only", None), ("", None),
])
def test_first_ip_in_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(ipf.first_ip_in_text(F.col("t")).alias("ip")).first().ip == expected


def test_event_rows_need_only_raw_lines(spark):
    # made-up lines: with a type but no subtype, and without pairs
    raw = raw_frame(spark, [GOLDEN, GOLDEN.replace("tz=", 'date=2024-01-01 time=00:00:07 tz='), '<189>type="traffic" srcip=10.1.2.3', "no pairs"])
    columns = ["dataset", "raw", "received_at", "event_time"]
    assert event_rows.fortigate_rows(raw).select(columns).collect() == fortigate_events(raw).select(columns).collect()
