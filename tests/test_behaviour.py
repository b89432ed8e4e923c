"""Behavioural jobs on made-up traffic built by the tests (addresses and times are invented)."""

from __future__ import annotations

import datetime as dt

from conftest import raw_frame

from emberwall.operators.fortigate import fortigate_events
from emberwall.operators.graph import connected_components

BASE = dt.datetime(2026, 2, 3, 10, 0, 0)


def line(t: dt.datetime, src: str, dst: str, port: int, action: str = "accept", sid: int = 1) -> str:
    return (f'<189>date={t:%Y-%m-%d} time={t:%H:%M:%S} tz="+0000" type="traffic" subtype="forward" '
            f'srcip={src} dstip={dst} dstport={port} proto=6 srcport=40000 action="{action}" sessionid={sid} '
            f'policytype="policy" duration=5 sentbyte=10 rcvdbyte=20')


def events_of(spark, lines):
    return fortigate_events(raw_frame(spark, lines))


def test_connected_components(spark):
    import random

    rng = random.Random(3)
    edges = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)] + [(f"x{rng.randrange(80):02}", f"x{rng.randrange(80):02}") for _ in range(50)]
    parent = {n: n for e in edges for n in e if e[0] != e[1]}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a != b and root(a) != root(b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    found = connected_components(spark, spark.createDataFrame([*edges, (None, "n000")], "src string, dst string"), "src", "dst").collect()
    assert {r.node: r.component for r in found} == {n: root(n) for n in parent} and len(found) == len(parent)
    assert connected_components(spark, spark.createDataFrame([], "src string, dst string"), "src", "dst").count() == 0
