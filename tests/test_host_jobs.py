"""Host and device jobs on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberwall.functions.times import edr_local_time
from emberwall.plans import host_jobs

T = dt.datetime(2026, 2, 3, 10, 0, 0)
HOUR, SECOND = dt.timedelta(hours=1), dt.timedelta(seconds=1)


def test_silences(spark):
    rows = [("a", T), ("a", T), ("a", T + HOUR), ("a", T + 2 * HOUR + SECOND), ("b", T), (None, T + 9 * HOUR), ("c", None),
            ("a", T + 3 * HOUR)]
    got = host_jobs.silences(spark.createDataFrame(rows, "peer_ip string, at timestamp"), "peer_ip", "at").collect()
    assert sorted(tuple(r) for r in got) == [("a", T + HOUR, T + 2 * HOUR + SECOND, 3601), ("b", T, None, 10800)]
    assert host_jobs.silences(spark.createDataFrame([], "peer_ip string, at timestamp"), "peer_ip", "at").count() == 0


def test_console_times(spark):
    texts = ["03-Feb-2026, 13:56:12", "31-Feb-2026, 13:56:12", "N/A", "03-Feb-2026", "3-Feb-2026, 13:56:12", "03-Feb-2026, 24:00:00", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(edr_local_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 2, 3, 18, 56, 12)] + [None] * 7


def test_inventory(spark):
    rows = [("panos", "10.0.0.1", T), ("cortex", "10.0.0.1", T + HOUR), ("panos", "10.0.0.1", T), ("panos", "8.8.8.8", T),
            ("fortigate", "fd00::1", T), ("panos", "N/A", T), ("panos", None, T)]
    got = host_jobs.inventory(spark.createDataFrame(rows, "product string, ip string, received_at timestamp")).collect()
    assert sorted(tuple(r) for r in got) == [("10.0.0.1", ["cortex", "panos"], True, 3, T, T + HOUR), ("fd00::1", ["fortigate"], False, 1, T, T)]


def test_traffic_around_a_detection(spark):
    detections = spark.createDataFrame([("x", "10.0.0.1", T), ("x", "10.0.0.1", T), ("y", "10.0.0.2", T), ("z", None, T), ("w", "10.0.0.1", None)],
                                       "raw string, source_ip string, detected_at timestamp")
    flows = [("10.0.0.1", d, t) for d, t in [("a", T - HOUR), ("a", T - HOUR - SECOND), ("a", T), ("b", T + HOUR), ("b", T + HOUR), (None, T),
                                              ("c", T + HOUR + SECOND), ("d", None)]]
    got = host_jobs.traffic_around(detections, spark.createDataFrame(flows, "srcip string, dstip string, event_time timestamp")).collect()
    assert {(r.raw, *r[3:]) for r in got} == {("x", 1, 4, 1), ("y", 0, 0, 0), ("z", None, None, None), ("w", None, None, None)}
    assert len(got) == 5


def test_importance_matches_plain_iteration(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("a", "e")]
    hosts = sorted({h for link in links for h in link})
    want = dict.fromkeys(hosts, 1 / len(hosts))
    for _ in range(200):
        idle = sum(want[h] for h in hosts if not any(s == h for s, _ in links)) / len(hosts)
        want = {h: 0.15 / len(hosts) + 0.85 * (idle + sum(want[s] / sum(x == s for x, _ in links) for s, t in links if t == h)) for h in hosts}
    got = {r.host: r for r in host_jobs.importance(spark, spark.createDataFrame(links, "source string, target string")).collect()}
    assert {h: got[h].importance for h in hosts} == pytest.approx(want, rel=1e-3)
    assert (got["c"].peers_in, got["c"].peers_out, got["e"].peers_out) == (2, 1, 0)
    assert host_jobs.importance(spark, spark.createDataFrame([], "source string, target string")).count() == 0
