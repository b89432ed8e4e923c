"""Very long field values, values near the end of a number's range, and sentences and addresses in odd places (all made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberwall.functions.flow import whole_sum
from emberwall.functions.ip import first_ip_in_text
from emberwall.functions.kv import comma_kv
from emberwall.operators.appliances import cef_parts, edr_audit_patterns
from emberwall.plans.appliance_jobs import _MAIL_MSG_ITEM

WORDS = "some long command line " * 45_000


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "raw string").select(column.alias("x")).first()["x"]


def test_cef_value_of_a_megabyte(spark):
    got = one(spark, f"CEF:0|a|b\\|c|1|2|n|5|cmd={WORDS}x\\=1 act=ok", cef_parts(F.col("raw"))["extension"])
    assert got == {"cmd": f"{WORDS}x=1", "act": "ok"}


def test_comma_pairs_of_a_megabyte(spark):
    assert one(spark, f'a=1,b="{WORDS},x",c={WORDS},d="open, end', comma_kv(F.col("raw"))) == {
        "a": "1", "b": f"{WORDS},x", "c": WORDS, "d": "open, end"}


def test_mail_message_of_a_megabyte(spark):
    got = one(spark, f"to=<a>, note={WORDS}(x, y), stat=Sent", F.regexp_extract_all(F.col("raw"), F.lit(_MAIL_MSG_ITEM), 0))
    assert got == ["to=<a>", f" note={WORDS}(x, y)", " stat=Sent"]


def test_many_short_groups(spark):
    items = "[a,b](c)" * 100_000
    assert one(spark, f"to=<a>,note={items},stat=Sent", F.regexp_extract_all(F.col("raw"), F.lit(_MAIL_MSG_ITEM), 0)) == ["to=<a>", f"note={items}", "stat=Sent"]
    parts = cef_parts(F.col("raw"))
    line = "CEF:0|" + "a\\|" * 100_000 + "|product|1|2|n|5|act=ok"
    assert one(spark, line, parts["device_vendor"]) == "a|" * 100_000 and one(spark, line, parts["extension"]) == {"act": "ok"}


def test_first_address_in_text(spark):
    for text, address in (("from ::ffff:1.2.3.4 ok", "::ffff:1.2.3.4"), ("2001:db8::1: ok", "2001:db8::1"), ("at 12:30:45 from 10.0.0.1", "10.0.0.1"),
                          ("fe80::1 then 1.1.1.1", "fe80::1"), ("no address", None)):
        assert one(spark, text, first_ip_in_text(F.col("raw"))) == address


def test_exception_for_collector_groups(spark):
    text = "Exception from event ID 12 was created for Collector group(s) [All Groups] to destination/s [any] and user/s [all]"
    cols = edr_audit_patterns(F.col("raw"))
    got = spark.createDataFrame([(text,)], "raw string").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert str(got["event_id"]) == "12" and got["group"] == "All Groups" and got["action"] is None


def test_sums_beyond_the_range_are_null(spark):
    df = spark.createDataFrame([("a", 9 * 10 ** 18), ("a", 9 * 10 ** 18), ("b", 5), ("b", None), ("c", None)], "k string, v long")
    assert {r.k: r.s for r in df.groupBy("k").agg(whole_sum("v").alias("s")).collect()} == {"a": None, "b": 5, "c": 0}
