"""Minute rollup jobs and their reconciliation against raw traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.flow import whole_sum
from emberwall.functions.times import utc_date
from emberwall.operators import lookups, rollups
from emberwall.plans.fortigate_fields import events
from emberwall.sources import sinks
from emberwall.sources.tables import read_table
from emberwall.plans.sql_text import FORTIGATE_PARSED, event_time_sql, field, is_internal, is_valid_ip, locality, long_field

DIRECTION_COLUMNS = ["minute"] + [n for n, _ in rollups.DIRECTION_KEYS] + [
    "sessions", "bytes_sum", "sent_sum", "received_sum", "duration_ns_sum", "risk_max"]
LOCALITY_COLUMNS = ["pair", "minute"] + [n for n, _ in rollups.LOCALITY_KEYS] + ["sessions", "risk_sum", "bytes_sum"]


def direction_rollup_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Direction-family minute rollup of the folder's FortiGate traffic (not stored)."""
    return rollups.direction_rollup(events(spark, table_dir)).select(*DIRECTION_COLUMNS)


def direction_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Direction rollup stored by month, with constant labels restored after aggregation."""
    r = direction_rollup_table(spark, table_dir)
    labelled = r.select("*", F.lit("fortinet.fortigate.traffic.forward").alias("dataset"),
                        F.lit("Fortinet").alias("observer_vendor"), F.lit("FortiGate").alias("observer_product"),
                        F.date_format(utc_date(F.col("minute")), "yyyy-MM").alias("month"))
    stored = sinks.write_partitioned(spark, labelled, "direction_rollup", ["month"])
    return stored.select(*DIRECTION_COLUMNS)


ADDRESSES = ["source_ip", "source_nat_ip", "destination_ip", "destination_nat_ip"]


def enrich_rollup(rollup: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """The rollup's rows with country and city of all four addresses, related addresses and users, and the dataset.

    Every distinct address is looked up once, whatever the number of minutes it occurs in.
    """
    keyed = ipf.add_ip_keys(rollup, {f"__{a}": a for a in ADDRESSES})
    placed = lookups.longest_prefix_lookups(keyed, [(f"__{a}_hex", a[:-2]) for a in ADDRESSES], geo_blocks, ["country", "city"])
    valid = [F.when(F.col(f"__{a}_fam").isNotNull(), F.col(a)) for a in ADDRESSES]
    user = F.col("user_name")
    return placed.select(*rollup.columns, *[a[:-2] + v for a in ADDRESSES for v in ("country", "city")],
                         F.array_distinct(F.array_compact(F.array(*valid))).alias("related_ip"),
                         F.when(user != "", F.array(user)).otherwise(F.array().cast("array<string>")).alias("related_user"),
                         F.lit("fortinet.fortigate.traffic.forward").alias("dataset"))


def rollup_enrichment(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored direction rollup, enriched after aggregation and stored by month."""
    rollup = direction_rollup(spark, table_dir).drop("sent_sum", "received_sum", "duration_ns_sum", "risk_max")
    enriched = enrich_rollup(rollup, read_table(spark, table_dir, "geo_blocks"))
    month = F.date_format(utc_date(F.col("minute")), "yyyy-MM").alias("month")
    return sinks.write_partitioned(spark, enriched.select("*", month), "enriched_rollup", ["month"]).drop("month")


def locality_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Locality-pair rollup stored by week."""
    ev = events(spark, table_dir)
    ev = lookups.add_transport(ev, read_table(spark, table_dir, "ip_protocols"), "proto_n")
    ev = lookups.add_service_category(ev, read_table(spark, table_dir, "port_categories"), "transport",
                                      "dstport_n", out="__cat")
    ev = ev.select("*", F.coalesce(F.col("__cat"), F.lit("uncategorized")).alias("protocol_category"))
    r = rollups.locality_rollup(ev).select(*LOCALITY_COLUMNS)
    day = utc_date(F.col("minute"))
    week = F.date_sub(day, F.weekday(day))
    stored = sinks.write_partitioned(spark, r.select("*", F.coalesce(week.cast("string"), F.lit("unknown"))
                                                     .alias("week")), "locality_rollup", ["week"])
    return stored.select(*LOCALITY_COLUMNS)


def rollup_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions and bytes per (day, direction) from raw rows versus from the minute rollup."""
    ev = events(spark, table_dir)
    raw = (rollups.forward_policy_traffic(ev).where(F.col("direction").isNotNull())
           .groupBy(utc_date(F.col("event_time")).alias("day"), "direction")
           .agg(F.count(F.col("sessionid")).alias("raw_sessions"),
                whole_sum("network_bytes").alias("raw_bytes")))
    roll = (rollups.direction_rollup(ev).groupBy(utc_date(F.col("minute")).alias("day"), "direction")
            .agg(F.sum("sessions").cast("long").alias("rollup_sessions"),
                 F.sum("bytes_sum").cast("long").alias("rollup_bytes")))
    j = raw.join(roll, raw["day"].eqNullSafe(roll["day"]) & raw["direction"].eqNullSafe(roll["direction"]), "left")
    return j.select(raw["day"], raw["direction"], "raw_sessions",
                    F.coalesce("rollup_sessions", F.lit(0)).cast("long").alias("rollup_sessions"),
                    "raw_bytes", F.coalesce("rollup_bytes", F.lit(0)).cast("long").alias("rollup_bytes"),
                    ((F.col("raw_sessions") == F.coalesce("rollup_sessions", F.lit(0)))
                     & (F.col("raw_bytes") == F.coalesce("rollup_bytes", F.lit(0)))).alias("matches"))


# DuckDB statements over the raw tables (views named like the tables) that restate
# results of the jobs above; tests compare each job with its statement.
_DIRECTION_KEYS = """date_trunc('minute', event_time) AS minute, direction, srcip AS source_ip,
    transip AS source_nat_ip, "user" AS user_name, "group" AS group_name, crlevel AS risk_level,
    dstip AS destination_ip, dstport AS destination_port, tranip AS destination_nat_ip,
    tranport AS destination_nat_port, srcintf AS ingress_interface, dstintf AS egress_interface,
    host AS observer_hostname,
    CASE WHEN policyid IS NOT NULL THEN policyid || ' - ' || coalesce(policyname, 'NoRuleName') END AS rule_id_name,
    proto AS iana_number, service, app AS application, appcat AS app_category, action, utmaction AS utm_action,
    vd AS vdom"""

DIRECTION_ROLLUP_SQL = f"""
WITH {FORTIGATE_PARSED},
  ev AS (
    SELECT raw, host, {field('type')} AS type, {field('subtype')} AS subtype, {field('policytype')} AS policytype,
      {field('logid')} AS logid, {field('srcip')} AS srcip, {field('dstip')} AS dstip, {field('transip')} AS transip,
      {field('tranip')} AS tranip, {field('user')} AS "user", {field('group')} AS "group",
      {field('crlevel')} AS crlevel, {long_field('dstport')} AS dstport, {long_field('tranport')} AS tranport,
      {field('srcintf')} AS srcintf, {field('dstintf')} AS dstintf, {field('policyid')} AS policyid,
      {field('policyname')} AS policyname, {long_field('proto')} AS proto, {field('service')} AS service,
      {field('app')} AS app, {field('appcat')} AS appcat, {field('action')} AS action,
      {field('utmaction')} AS utmaction, {field('vd')} AS vd, {field('sessionid')} AS sessionid,
      {long_field('sentbyte')} AS sentbyte, {long_field('rcvdbyte')} AS rcvdbyte, {long_field('duration')} AS duration,
      {long_field('crscore')} AS crscore, {event_time_sql()} AS event_time
    FROM fgt),
  ev2 AS (
    SELECT *, {is_valid_ip('srcip')} AS src_ok, {is_valid_ip('dstip')} AS dst_ok,
      {is_internal('srcip')} AS src_int, {is_internal('dstip')} AS dst_int FROM ev),
  f AS (
    SELECT *, CASE WHEN NOT (src_ok AND dst_ok) THEN NULL WHEN src_int AND dst_int THEN 'internal'
                   WHEN src_int THEN 'outbound' WHEN dst_int THEN 'inbound' ELSE 'external' END AS direction
    FROM ev2
    WHERE type = 'traffic' AND subtype = 'forward' AND policytype = 'policy' AND logid IS DISTINCT FROM '0000000020')
SELECT {_DIRECTION_KEYS},
  count(sessionid) AS sessions, CAST(coalesce(sum(sentbyte + rcvdbyte), 0) AS BIGINT) AS bytes_sum,
  CAST(coalesce(sum(sentbyte), 0) AS BIGINT) AS sent_sum, CAST(coalesce(sum(rcvdbyte), 0) AS BIGINT) AS received_sum,
  CAST(coalesce(sum(CAST(duration AS HUGEINT) * 1000000000), 0) AS DECIMAL(38, 0)) AS duration_ns_sum,
  max(crscore) AS risk_max
FROM f WHERE direction IS NOT NULL GROUP BY ALL
"""

LOCALITY_ROLLUP_SQL = f"""
WITH {FORTIGATE_PARSED},
  protos AS (SELECT number, lower(nullif(trim(keyword), '')) AS transport FROM ip_protocols),
  pc AS (SELECT DISTINCT lower(transport) AS t, port, category FROM port_categories),
  ev AS (
    SELECT host, {field('type')} AS type, {field('subtype')} AS subtype, {field('policytype')} AS policytype,
      {field('logid')} AS logid, {field('srcip')} AS srcip, {field('dstip')} AS dstip, {field('srcintf')} AS srcintf,
      {field('dstintf')} AS dstintf, {field('policyid')} AS policyid, {field('policyname')} AS policyname,
      {field('service')} AS service, {long_field('proto')} AS proto, {long_field('dstport')} AS dstport,
      {field('app')} AS app, {field('appcat')} AS appcat, {field('action')} AS action, {field('utmaction')} AS utmaction,
      {field('vd')} AS vd, {field('sessionid')} AS sessionid, {long_field('crscore')} AS crscore,
      {long_field('sentbyte')} AS sentbyte, {long_field('rcvdbyte')} AS rcvdbyte, {event_time_sql()} AS event_time,
      {locality(field('srcip'))} AS sl, {locality(field('dstip'))} AS dl
    FROM fgt),
  f AS (
    SELECT ev.*, p.transport FROM ev LEFT JOIN protos p ON p.number = ev.proto
    WHERE type = 'traffic' AND subtype = 'forward' AND policytype = 'policy' AND logid IS DISTINCT FROM '0000000020'
      AND sl IN ('private', 'public') AND dl IN ('private', 'public')),
  c AS (
    SELECT f.*, coalesce(
      (SELECT any_value(category) FROM pc WHERE pc.t = f.transport AND pc.port = f.dstport AND f.transport IN ('tcp', 'udp')),
      (SELECT any_value(category) FROM pc WHERE pc.t = f.transport AND pc.port IS NULL AND f.transport NOT IN ('tcp', 'udp')),
      'uncategorized') AS protocol_category
    FROM f)
SELECT sl || '2' || dl AS pair, date_trunc('minute', event_time) AS minute, srcip AS source_ip, dstip AS destination_ip,
  srcintf AS ingress_interface, dstintf AS egress_interface,
  CASE WHEN policyid IS NOT NULL THEN policyid || ' - ' || coalesce(policyname, 'NoRuleName') END AS rule_id_name,
  service, protocol_category, app AS application, appcat AS app_category, action, utmaction AS utm_action,
  host AS observer_hostname, vd AS vdom,
  count(sessionid) AS sessions, CAST(coalesce(sum(crscore), 0) AS BIGINT) AS risk_sum,
  CAST(coalesce(sum(sentbyte + rcvdbyte), 0) AS BIGINT) AS bytes_sum
FROM c GROUP BY ALL
"""

ROLLUP_RECONCILIATION_SQL = f"""
WITH {FORTIGATE_PARSED},
  ev AS (SELECT {field('type')} AS type, {field('subtype')} AS subtype, {field('policytype')} AS policytype,
           {field('logid')} AS logid, {field('srcip')} AS srcip, {field('dstip')} AS dstip, {field('sessionid')} AS sid,
           {long_field('sentbyte')} + {long_field('rcvdbyte')} AS b, {event_time_sql()} AS event_time FROM fgt),
  f AS (SELECT *, {is_valid_ip('srcip')} AND {is_valid_ip('dstip')} AS ok FROM ev
        WHERE type = 'traffic' AND subtype = 'forward' AND policytype = 'policy' AND logid IS DISTINCT FROM '0000000020'),
  d AS (SELECT *, CASE WHEN NOT ok THEN NULL WHEN {is_internal('srcip')} AND {is_internal('dstip')} THEN 'internal'
                       WHEN {is_internal('srcip')} THEN 'outbound' WHEN {is_internal('dstip')} THEN 'inbound'
                       ELSE 'external' END AS direction FROM f),
  t AS (SELECT CAST(event_time AS DATE) AS day, direction, count(sid) AS n, CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes
        FROM d WHERE direction IS NOT NULL GROUP BY ALL)
SELECT day, direction, n AS raw_sessions, n AS rollup_sessions, bytes AS raw_bytes, bytes AS rollup_bytes,
  true AS matches
FROM t
"""
