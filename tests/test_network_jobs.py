"""Traffic of both firewall makes, incidents, first contacts and impossible travel against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import os
import random
import re
from collections import Counter, defaultdict

import brute
import pytest

from emberwall.plans import contact_jobs, host_jobs

T = dt.datetime(2026, 2, 3, 10, 0, 0)
HOUR = dt.timedelta(hours=1)
PRIVATE = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(os.path.normpath(data_dir)), request.param)


def _valid(text):
    return text if brute.ip(text) is not None else None


def _direction(src, dst):
    a, b = brute.internal(src), brute.internal(dst)
    return None if a is None or b is None else {(1, 1): "internal", (1, 0): "outbound", (0, 1): "inbound", (0, 0): "external"}[a, b]


def _total(f, *names):
    parts = [brute.to_long(f.get(n)) for n in names]
    return None if None in parts else sum(parts)


def _incidents(alerts):
    by_host, want = defaultdict(list), []
    for product, host, at in alerts:
        if brute.ip(host) is not None and any(brute.ip(host) in n for n in PRIVATE if n.version == brute.ip(host).version):
            by_host[host].append((at, product))
    for host, seen in by_host.items():
        runs = []
        for at, product in sorted(seen):
            if not runs or at - runs[-1][-1][0] > HOUR:
                runs.append([])
            runs[-1].append((at, product))
        want += [(host, run[0][0], run[-1][0], len(run), sorted({p for _, p in run})) for run in runs]
    return sorted(want)


def test_host_incidents(spark, table_dir):
    alerts = set()
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") in ("traffic", "utm") and f.get("crscore"):
            alerts.add(("fortigate", f.get("srcip", f.get("src")), r["received_at"], r["raw"]))
    for r in brute.rows(table_dir, "panos_log"):
        c = brute.panos_record(r["raw"])
        if len(c) > 6 and c[2] == "THREAT":
            alerts.add(("panos", c[6], r["received_at"], r["raw"]))
    for r in brute.rows(table_dir, "appliance_log"):
        product, body, host = r["listener"], re.sub(r"^<[0-9]{1,3}>", "", r["raw"]), None
        if product == "cortex" and brute.cef(r["raw"]):
            host = brute.cef(r["raw"])[1].get("src")
        elif product == "fortiedr":
            f = brute.edr_fields(re.sub(r"^<[0-9]{1,3}>1 \S+ \S+ \S+ \S+ \S+ (?:-|(?:\[[^\]]*\])+) ?", "", r["raw"]))
            host = f.get("Source IP") if f.get("Message Type") == "Security Event" else None
        elif product in ("fortiweb", "fortiappsec"):
            f = (brute.json_fields(body) or {}) if product == "fortiweb" else brute.kv(body)
            host = f.get("dst") if f.get("type") == "attack" else None
        alerts.add((product, host, r["received_at"], r["raw"]))
    want = _incidents([(p, h, at.replace(tzinfo=None)) for p, h, at, _ in alerts])
    got = sorted(tuple(r) for r in host_jobs.host_incidents(spark, table_dir).collect())
    assert got == want and want


def test_incidents_end_after_an_hour_of_silence(spark):
    second = dt.timedelta(seconds=1)
    rows = [("panos", "10.0.0.1", T), ("cortex", "10.0.0.1", T + HOUR), ("panos", "10.0.0.1", T + 2 * HOUR + second), ("panos", "10.0.0.1", T),
            ("panos", "8.8.8.8", T), ("panos", None, T), ("panos", "", T), ("fortiweb", "fd00::1", T)]
    got = host_jobs.incidents(spark.createDataFrame(rows, "product string, host string, at timestamp")).collect()
    assert sorted(tuple(r) for r in got) == _incidents([(p, h, at) for p, h, at in rows])
    assert len(got) == 3


def _contacts(rows):
    first = {}
    for s, d, at in rows:
        first[s, d] = min(first.get((s, d), at), at)
    count = Counter((s, d) for s, d, _ in rows)
    last = {(s, d): max(a for x, y, a in rows if (x, y) == (s, d)) for s, d in first}
    return sorted((s, d, at, last[s, d], count[s, d], sum(y == d and a < at for (_, y), a in first.items())) for (s, d), at in first.items())


def test_first_contacts(spark, data_dir):
    rows = []
    for r in brute.rows(os.path.join(data_dir, "sf0.001"), "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") == "traffic" and _valid(f.get("srcip")) and _valid(f.get("dstip")) and brute.event_time(f):
            rows.append((f["srcip"], f["dstip"], brute.event_time(f)))
    got = contact_jobs.first_contacts(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert sorted(tuple(r) for r in got) == _contacts(rows)


def test_contacts_of_a_busy_destination(spark):
    """Many sources of one destination, several at the same second and over several hours."""
    rng = random.Random(3)
    rows = [(f"10.0.0.{rng.randrange(60)}", rng.choice("aab"), T + dt.timedelta(seconds=600 * rng.randrange(40))) for _ in range(300)]
    got = contact_jobs.contacts(spark.createDataFrame(rows, "source_ip string, destination_ip string, event_time timestamp")).collect()
    assert sorted(tuple(r) for r in got) == _contacts(rows)


def _distance(a, b):
    """By the angle between unit vectors."""
    (p, q), (r, s) = [[math.radians(x) for x in place] for place in (a, b)]
    u, v = [(math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((p, q), (r, s))]
    cross = [u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v)))


def _travels(logins):
    by_user, want = defaultdict(list), {}
    for user, at, ip, lat, lon in set(logins):
        by_user[user].append((at, ip, lat, lon))
    for user, seen in by_user.items():
        seen.sort()
        for old, new in zip(seen, seen[1:]):
            km, hours = _distance(old[2:], new[2:]), (new[0] - old[0]).total_seconds() / 3600
            if old[2:] != new[2:] and (hours == 0 or km / hours > 900):
                want[user, old[0], old[1], new[0], new[1]] = (km, km / hours if hours else None)
    return want


def _same_travels(got, want):
    assert {tuple(r)[:5] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        km, speed = want[tuple(r)[:5]]
        assert r.distance_km == pytest.approx(km, rel=1e-9)
        assert r.speed_kmh == (None if speed is None else pytest.approx(speed, rel=1e-9))


def test_impossible_travel(spark, table_dir):
    blocks = [(ipaddress.ip_network(b["cidr"], strict=False), b["lat"], b["lon"]) for b in brute.rows(table_dir, "geo_blocks")]
    logins = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        ip, at = brute.ip(f.get("remip")), brute.event_time(f)
        if (f.get("type"), f.get("subtype"), f.get("action")) == ("event", "vpn", "tunnel-up") and f.get("user") and ip and at:
            inside = [b for b in blocks if b[0].version == ip.version and ip in b[0]]
            if inside:
                logins.append((f["user"], at, f["remip"], *max(inside, key=lambda b: b[0].prefixlen)[1:]))
    _same_travels(contact_jobs.impossible_travel(spark, table_dir).collect(), _travels(logins))


def test_travels_across_days_and_at_one_time(spark):
    """The logins are made up: a few users between four places, some at the same second, some days apart."""
    rng = random.Random(5)
    places = {"1.0.0.1": (52.5, 13.4), "1.0.0.2": (40.7, -74.0), "1.0.0.3": (-33.9, 151.2), "1.0.0.4": (52.5, 13.4)}
    rows = set()
    for _ in range(200):
        ip = rng.choice(list(places))
        rows.add((rng.choice("abc"), T + rng.randrange(200) * HOUR, ip, *places[ip]))
    logins = spark.createDataFrame(sorted(rows), "user_name string, at timestamp, ip string, lat double, lon double")
    want = _travels(rows)
    _same_travels(contact_jobs.fast_travels(logins).collect(), want)
    assert any(speed is None for _, speed in want.values())
