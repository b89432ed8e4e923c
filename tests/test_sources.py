"""Stored derived tables and writers."""

from __future__ import annotations

import os
import tempfile

from conftest import raw_frame
from emberwall.plans import exploration, fortigate_fields
from emberwall.sources import feed, sinks


def test_a_new_raw_file_is_the_only_one_parsed(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    raw, table = os.path.join(folder, "fgt_log.parquet"), os.path.join(folder, "table")
    line = 'date=2026-02-0{day} time=0{n}:00:00 tz="+0000" type="{kind}" subtype="forward" srcip=10.0.0.{n}'  # made up for the test

    def land(day, *kinds):
        raw_frame(spark, [line.format(day=day, n=n, kind=k) for n, k in enumerate(kinds)], f"2026-02-0{day} 12:00:00").coalesce(1).write.mode("append").parquet(raw)

    def follow():
        stored = feed.append_new_files(spark, raw, table, fortigate_fields.stored_columns, ["route", "event_date"])
        return sorted((r.route, str(r.event_date), r.srcip) for r in stored.collect()), {f: os.stat(f[7:]).st_mtime_ns for f in stored.inputFiles()}

    land(2, "traffic", "traffic", "other")
    feed_id = feed.feed_id(feed.landed_files(spark, raw))
    rows, files = follow()
    assert rows == [("_unmatched", "2026-02-02", "10.0.0.2"), ("traffic", "2026-02-02", "10.0.0.0"), ("traffic", "2026-02-02", "10.0.0.1")]
    assert follow() == (rows, files)
    land(2, "traffic")
    land(3, "utm")
    more, now = follow()
    assert more == sorted([*rows, ("traffic", "2026-02-02", "10.0.0.0"), ("utm", "2026-02-03", "10.0.0.0")])
    assert files.items() < now.items() and len(now) == len(files) + 2
    assert feed.feed_id(feed.landed_files(spark, raw)) == feed_id


def test_stored_events_hold_no_second_copy_of_the_line(spark):
    stored = fortigate_fields.stored_columns(raw_frame(spark, ["type=event"]))
    assert "raw" in stored.columns and not {"pairs", "fields", "message"} & set(stored.columns)


def test_large_files_are_dealt_to_more_tasks_than_cores():
    landed = lambda count, size: [(0, f"part-{n}", size) for n in range(count)]
    assert fortigate_fields.parsing_tasks(landed(1, 1000), 4) == 4
    assert fortigate_fields.parsing_tasks(landed(2, 1 << 30), 4) == 64
    assert fortigate_fields.parsing_tasks(landed(4, 1 << 30), 4) is None


def test_time_ranges_and_routes_skip_partitions(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = exploration.event_selection(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "route" in filters and "event_date" in filters


def test_write_events_keeps_rows_without_time(spark):
    import datetime as dt

    df = spark.createDataFrame([("a", "ds1", dt.datetime(2026, 2, 2, 23, 59)), ("b", "ds1", None),
                                ("c", "_unmatched", None)], "raw string, dataset string, event_time timestamp")
    out = sinks.write_events(spark, df, "test_events")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())


def test_ndjson_export_omits_excluded_and_null_fields(spark):
    import json

    df = spark.createDataFrame([("h", "/p", "q=1", None)], "url_domain string, url_path string, url_query string, x string")
    folder = sinks.export_ndjson(spark, df, "test_export", exclude=["url_query"])
    lines = [json.loads(line) for p in os.listdir(folder) if p.endswith(".json")
             for line in open(os.path.join(folder, p)) if line.strip()]
    assert lines == [{"url_domain": "h", "url_path": "/p"}]


def test_a_report_of_few_columns_keeps_only_these(spark, tmp_path):
    """Until the whole event table holds all files, a narrower one serves a report, with the same values."""
    line = '<189>Feb 02 08:00:00 fw date=2026-02-02 time=08:00:00 tz="+0000" type="traffic" subtype="forward" srcip=10.0.0.{} dstip=2001:db8::1 dstport=22'
    lines = [line.format(i) for i in range(5)] + ["no fields", None]  # made up for the test
    raw_frame(spark, lines).coalesce(1).write.parquet(str(tmp_path / "fgt_log.parquet"))
    columns = ["route", "srcip", "dst_fam", "dstport_n", "event_time"]
    narrow = fortigate_fields.events(spark, str(tmp_path), columns)
    kept = os.path.dirname(narrow.inputFiles()[0].split("/route=")[0].removeprefix("file:"))
    assert set(spark.read.parquet(f"{kept}/events").columns) == {*columns, "event_date"}
    whole = fortigate_fields.events(spark, str(tmp_path)).select(*columns)
    assert narrow.count() == 7 and narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()
    assert not set(fortigate_fields.events(spark, str(tmp_path), columns).inputFiles()) & set(narrow.inputFiles())
