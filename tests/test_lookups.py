"""Lookups against small tables: hits, misses and repeated keys (all values are made up for the tests)."""

from __future__ import annotations

from emberwall.operators import lookups


def protocols(spark):
    return spark.createDataFrame([(6, " TCP "), (17, "UDP"), (1, "ICMP"), (61, " ")], "number int, keyword string")


def test_protocol_by_number_and_by_name(spark):
    df = spark.createDataFrame([(1, 6, "Udp"), (2, 61, "none"), (3, None, None)], "id int, proto int, name string")
    named = lookups.add_transport(df, protocols(spark), "proto")
    rows = lookups.add_protocol_number(named, protocols(spark), "name").orderBy("id").collect()
    assert [(r.transport, r.iana_number) for r in rows] == [("tcp", 17), (None, None), (None, None)]


def test_service_category_by_port_or_transport(spark):
    categories = spark.createDataFrame([("TCP", 443, "web"), ("tcp", 443, "web"), ("udp", 53, "dns"), ("icmp", None, "control")],
                                       "transport string, port int, category string")
    df = spark.createDataFrame([(1, "tcp", 443), (2, "udp", 443), (3, "ICMP", 0), (4, None, 443)], "id int, t string, p int")
    rows = lookups.add_service_category(df, categories, "t", "p").orderBy("id").collect()
    assert [r.category for r in rows] == ["web", "uncategorized", "control", None]


def test_waf_description_once_per_event(spark):
    signatures = spark.createDataFrame([("7", "SQL injection"), ("7", "SQL injection")], "log_id string, description string")
    df = spark.createDataFrame([(1, "7"), (2, "8")], "id int, log_id string")
    rows = lookups.add_waf_description(df.withColumnRenamed("log_id", "own"), signatures, "own").orderBy("id").collect()
    assert [r.description for r in rows] == ["SQL injection", None]
