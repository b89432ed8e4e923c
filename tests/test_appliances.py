"""Appliance dialects on hand-written lines (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberwall.functions.kv import get
from emberwall.operators import appliances as ap


def frame(spark, rows):
    ts = dt.datetime(2026, 2, 2)
    return spark.createDataFrame([(raw, ts, None, lst) for lst, raw in rows],
                                 "raw string, received_at timestamp, peer_ip string, listener string")


def test_cef_header_extension_and_labels(spark):
    raw = (r"<14>Feb 06 2026 20:22:38 host CEF:0|Vendor|XDR\|Pro|1|id|Alert \| x|6|src=10.0.0.5 spt=99 "
           r"cs1Label=Initiated by cs1=a b.exe -k a\=b cs2=no label here fs1Label=Score fs1=0.5 act=Detected")
    df = frame(spark, [("cortex", raw), ("cortex", "<14>no cef here")])
    p = ap.cef_parts(F.col("raw"))
    rows = df.select(*[p[k].alias(k) for k in ["device_product", "name", "severity", "extension"]],
                     ap.cef_custom_labels(p["extension"]).alias("custom")).collect()
    r = rows[0]
    assert r.device_product == "XDR|Pro" and r.name == "Alert | x" and r.severity == "6"
    assert r.extension["cs1"] == "a b.exe -k a=b" and r.extension["act"] == "Detected"
    assert r.custom == {"InitiatedBy": "a b.exe -k a=b", "cs2Label": "no label here", "Score": "0.5"}
    assert rows[1].extension == {} and rows[1].device_product is None


def test_edr_fields_and_audit_patterns(spark):
    raw = ("<134>1 2026-02-02T06:29:38Z edr - - - - Message Type: Audit;Process Path: C:\\a.exe;"
           "Rules List: r1, r2;Description: Event 12 was handled;Source IP: N/A")
    df = ap.appliance_fields(frame(spark, [("fortiedr", raw)]))
    pats = ap.edr_audit_patterns(get(F.col("fields"), "Description"))
    r = df.select("fields", ap.edr_rules(F.col("fields")).alias("rules"),
                  *[v.alias(k) for k, v in pats.items()]).first()
    assert r.fields["Process Path"] == "C:\\a.exe" and r.rules == ["r1", "r2"]
    assert (r.event_id, r.action) == (12, "handled")


def test_audit_sentences_in_order(spark):
    cases = {
        'Classification changed to "Malicious" for event 3712': (3712, "Classification changed", "Malicious", None),
        'Collector [WS-1] state was changed to "Isolated"': (None, "changed", None, "Isolated"),
        "Collector [WS-1] was registered and added to the system": (None, "registered", None, None),
        "Collector [WS-1] was disabled": (None, "disabled", None, None),
        'Policy "x" updated': (None, None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    p = ap.edr_audit_patterns(F.col("d"))
    got = {r.d: (r.event_id, r.action, r.classification, r.device_state) for r in
           df.select("d", *[p[k].alias(k) for k in ["event_id", "action", "classification", "device_state"]]).collect()}
    assert got == cases


def test_comma_dialect_and_json(spark):
    adc = '<134>date=2026-02-07,time=04:41:35,type=traffic,subtype=gslb,msg="ok, served",proto=6'
    web = '<189>{"type":"attack","n":5,"b":true,"s":"x"}'
    bad = '<189>{"type":"attack","src":"1.2'
    df = ap.appliance_fields(frame(spark, [("fortiadc", adc), ("fortiweb", web), ("fortiweb", bad)]))
    rows = df.select("fields").collect()
    assert rows[0].fields["msg"] == "ok, served" and rows[0].fields["proto"] == "6"
    assert rows[1].fields == {"type": "attack", "n": "5", "b": "true", "s": "x"}
    assert rows[2].fields is None
    ds = df.select(ap.appliance_dataset(F.col("fields"), F.col("listener")).alias("d")).collect()
    assert [r.d for r in ds] == ["fortinet.fortiadc.traffic.gslb", "fortinet.fortiweb.attack", "_unmatched"]


def test_json_bodies_are_exactly_one_object_with_numbers_as_written(spark):
    """The bodies are made up, most of them deliberately broken."""
    long = "1.50 and, 2 " * 20_000
    good = {'{"a":1.50,"b":true,"c":"x 1.50, 2","d":[1.0,{"e":"2.50"}],"f":null,"g":1e5}':
                {"a": "1.50", "b": "true", "c": "x 1.50, 2", "d": '[1.0,{"e":"2.50"}]', "f": None, "g": "1e5"},
            ' {"a":12345678901234567890.10, "a" : -0.0} ': {"a": "-0.0"}, "{}": {}, '{"q\\"7":"\\"8\\""}': {'q"7': '"8"'},
            '{"long":"' + long + '","n":' + "7" * 5000 + "}": {"long": long, "n": "7" * 5000}}
    bad = ['{"a":1} {"b":2}', '{"a":1}} {}', '{"a":1}] {}', '{"a":01}', '{"a":1},{}', '{"a":1', '{"a":1.}', "{'a':1}", '{"a":NaN}', "[1]", "7", "", "null"]
    rows = spark.createDataFrame([("<7>" + text, "fortiweb") for text in [*good, *bad]], "raw string, listener string")
    got = {r.raw[3:]: r.fields for r in ap.appliance_fields(rows).collect()}
    assert got == {**good, **dict.fromkeys(bad)}
