"""Exploration and threat-hunting reports over FortiGate events.

Each report filters typed events, aggregates once (partial aggregation runs
map-side, so only one row per key and task crosses the shuffle) and ranks the
small aggregated result. Top-k cuts are part of a report's definition and use
Spark's distributed top-k, never a driver-side sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emberwall.functions.flow import whole_sum
from emberwall.operators import lookups
from emberwall.operators.fortigate import boundary
from emberwall.plans.fortigate_fields import _catalog, events
from emberwall.sources.tables import read_table
from emberwall.plans.sql_text import FORTIGATE_PARSED, FORTIGATE_TYPED, field, is_valid_ip

# Actions that count as a failed connection attempt.
FAILED_ACTIONS = ["deny", "timeout", "server-rst", "client-rst"]


def _traffic(spark: SparkSession, table_dir: str) -> DataFrame:
    return events(spark, table_dir).where(F.col("route") == "traffic")


def _bytes_sum() -> Column:
    return whole_sum("network_bytes")


def _ranked(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by order with their 1-based rank (distributed top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.select("*", F.row_number().over(Window.orderBy(*order)).alias(rank_name))


def denied_fan_out(spark: SparkSession, table_dir: str, top: int = 20) -> DataFrame:
    """Internal sources denied access to the most distinct destinations."""
    ev = _traffic(spark, table_dir).where((F.col("action") == "deny") & F.col("src_valid").isNotNull()
                                          & F.col("dst_valid").isNotNull() & F.col("source_internal"))
    agg = ev.groupBy(F.col("srcip").alias("source_ip")).agg(
        F.countDistinct("dstip").alias("denied_destinations"), F.count("*").alias("denied_logs"))
    r = _ranked(agg, [F.col("denied_destinations").desc(), F.col("source_ip").asc()], top)
    return r.select(F.col("rank").cast("int"), "source_ip", "denied_destinations", "denied_logs")


def stream_list(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct log streams (host, type, subtype, vd, traffic logid) with hit counts."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    return ev.groupBy("host", "type", "subtype", "vd",
                      F.when(F.col("route") == "traffic", F.col("logid")).alias("logid")).agg(F.count("*").alias("hits"))


def facet_values(spark: SparkSession, table_dir: str, top: int = 25) -> DataFrame:
    """Top values of the cascading facets host, vd, subtype and direction.

    One rollup aggregation computes every facet level in a single shuffle; the
    cascade then runs over the small aggregated result.
    """
    facets = ["host", "vd", "subtype", "direction"]
    ev = _traffic(spark, table_dir).select(*facets)
    agg = ev.rollup(*facets).agg(F.count("*").alias("hits"), F.grouping_id().alias("gid"))
    out = None
    chosen: list[tuple[str, DataFrame]] = []
    n = len(facets)
    for i, facet in enumerate(facets):
        gid = (1 << (n - i - 1)) - 1  # this facet and all earlier ones grouped, later ones rolled up
        level = agg.where((F.col("gid") == gid) & F.col(facet).isNotNull())
        for prev, top_df in chosen:
            level = level.join(top_df, level[prev] == top_df[f"__top_{prev}"], "left_semi")
        vals = level.select(F.lit(facet).alias("facet"), F.col(facet).cast("string").alias("value"), "hits")
        ranked = _ranked(vals, [F.col("hits").desc(), F.col("value").asc()], top)
        ranked = ranked.select("facet", F.col("rank").cast("int"), "value", "hits")
        out = ranked if out is None else out.unionByName(ranked)
        top1 = ranked.where(F.col("rank") == 1).select(F.col("value").alias(f"__top_{facet}"))
        chosen.append((facet, F.broadcast(top1)))
    return out


def field_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which vendor fields occur per log type, how often, and their catalog type."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    pairs = boundary(ev, {"parsed": F.col("fields")}).select(F.col("type").alias("log_type"), F.explode("parsed").alias("field", "value"))
    agg = pairs.groupBy("log_type", "field").agg(F.count("*").alias("rows"),
                                                 F.count_if(F.col("value") != "").alias("non_empty"))
    cat = (_catalog(spark, table_dir).select(
        F.col("log_type").alias("__lt"), F.col("field").alias("__f"), F.col("data_type").alias("catalog_type")))
    j = agg.join(cat, (F.col("log_type") == F.col("__lt")) & (F.col("field") == F.col("__f")), "left")
    return j.select("log_type", "field", "rows", "non_empty", "catalog_type")


def direction_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logs, distinct sessions, bytes and risk per traffic direction."""
    ev = _traffic(spark, table_dir)
    return ev.groupBy("direction").agg(
        F.count("*").alias("logs"), F.countDistinct("sessionid").alias("sessions"), _bytes_sum().alias("bytes"),
        whole_sum("crscore_n").alias("risk"))


def direction_summary_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """As direction_summary with a mergeable HLL estimate of distinct sessions."""
    ev = _traffic(spark, table_dir)
    return ev.groupBy("direction").agg(
        F.count("*").alias("logs"), _bytes_sum().alias("bytes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sessionid", 14)).alias("sessions_approx"))


def action_breakdown(spark: SparkSession, table_dir: str) -> DataFrame:
    """Traffic logs per (action, utm action) with their percentage of all traffic logs."""
    ev = _traffic(spark, table_dir)
    agg = ev.groupBy(F.col("action"), F.col("utmaction").alias("utm_action")).agg(F.count("*").alias("logs"))
    total = F.sum("logs").over(Window.partitionBy(F.lit(1)))
    return agg.select("action", "utm_action", "logs", (F.col("logs") * 100.0 / total).alias("share"))


def traffic_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logs and bytes per UTC hour and direction."""
    from emberwall.functions.times import utc_floor

    ev = _traffic(spark, table_dir).where(F.col("event_time").isNotNull())
    return ev.groupBy(utc_floor(F.col("event_time"), 3600).alias("bucket"), "direction").agg(
        F.count("*").alias("logs"), _bytes_sum().alias("bytes"))


def top_talkers(spark: SparkSession, table_dir: str, top: int = 10) -> DataFrame:
    """Top source addresses by bytes within each direction."""
    ev = _traffic(spark, table_dir).where(F.col("direction").isNotNull() & F.col("src_valid").isNotNull())
    agg = ev.groupBy("direction", F.col("srcip").alias("source_ip")).agg(_bytes_sum().alias("bytes"),
                                                                         F.count("*").alias("logs"))
    w = Window.partitionBy("direction").orderBy(F.col("bytes").desc(), F.col("logs").desc(), F.col("source_ip").asc())
    r = agg.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top)
    return r.select("direction", F.col("rank").cast("int"), "source_ip", "bytes", "logs")


def _fan_out_input(spark: SparkSession, table_dir: str) -> DataFrame:
    return _traffic(spark, table_dir).where(F.col("src_valid").isNotNull() & F.col("dst_valid").isNotNull())


def fan_out(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct destinations and destination ports contacted by each source."""
    ev = _fan_out_input(spark, table_dir)
    return ev.groupBy(F.col("srcip").alias("source_ip")).agg(
        F.countDistinct("dstip").alias("destinations"), F.countDistinct("dstport_n").alias("destination_ports"),
        F.count("*").alias("logs"))


def fan_out_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct destinations per source estimated with mergeable HLL sketches."""
    ev = _fan_out_input(spark, table_dir)
    return ev.groupBy(F.col("srcip").alias("source_ip")).agg(
        F.count("*").alias("logs"), F.hll_sketch_estimate(F.hll_sketch_agg("dstip", 14)).alias("destinations_approx"))


def flow_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted type -> action and action -> subtype links for Sankey views."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    a = F.coalesce(F.col("action"), F.lit("none"))
    s = F.coalesce(F.col("subtype"), F.lit("none"))
    links = ev.select(F.explode(F.array(
        F.struct(F.lit(1).alias("stage"), F.col("type").alias("from_node"), a.alias("to_node")),
        F.struct(F.lit(2).alias("stage"), a.alias("from_node"), s.alias("to_node")))).alias("l"))
    return links.groupBy(F.col("l.stage").alias("stage"), F.col("l.from_node").alias("from_node"),
                         F.col("l.to_node").alias("to_node")).agg(F.count("*").alias("weight"))


def top_dns_domains(spark: SparkSession, table_dir: str, top: int = 50) -> DataFrame:
    """Registered domains asked in DNS logs by queries, distinct askers and blocks."""
    ev = events(spark, table_dir).where((F.col("route") == "utm") & (F.col("subtype") == "dns")
                                        & F.col("qname").isNotNull())
    name = F.regexp_replace(F.lower(F.col("qname")), r"\.$", "")
    ev = ev.select(name.alias("name"), "srcip", "action")
    ev = lookups.add_registered_domain(ev, "name", read_table(spark, table_dir, "domain_suffixes"))
    agg = ev.where(F.col("registered_domain").isNotNull()).groupBy("registered_domain").agg(
        F.count("*").alias("queries"), F.countDistinct("srcip").alias("askers"),
        F.count_if(F.col("action") == "block").alias("blocked"))
    r = _ranked(agg, [F.col("queries").desc(), F.col("registered_domain").asc()], top)
    return r.select(F.col("rank").cast("int"), "registered_domain", "queries", "askers", "blocked")


def top_countries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outbound traffic per destination country and AS."""
    from emberwall.functions import ip as ipf

    ev = _traffic(spark, table_dir).where(F.col("direction") == "outbound")
    cls = ipf.ip_class_from_key(F.col("dst_hex"), F.col("dst_fam"))
    ev = ev.select("dstip", "network_bytes", F.when(cls == "public", F.col("dst_hex")).alias("dl_hex"))
    ev = lookups.longest_prefix_lookups(ev, [("dl_hex", "destination_")], read_table(spark, table_dir, "geo_blocks"), ["country", "asn"])
    return ev.groupBy("destination_country", "destination_asn").agg(
        F.count("*").alias("logs"), _bytes_sum().alias("bytes"), F.countDistinct("dstip").alias("destinations"))


def rule_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hits, denies, distinct sources and first/last sighting of each firewall rule."""
    ev = _traffic(spark, table_dir).where(F.col("policyid").isNotNull())
    return ev.groupBy(F.col("host").alias("observer_hostname"), "rule_id_name").agg(
        F.count("*").alias("hits"), F.count_if(F.col("action") == "deny").alias("denied"),
        F.countDistinct("srcip").alias("sources"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def vpn_login_failures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Failed SSL-VPN logins per user and remote address."""
    ev = events(spark, table_dir).where((F.col("route") == "event") & (F.col("subtype") == "vpn")
                                        & (F.col("action") == "ssl-login-fail"))
    return ev.groupBy(F.col("user").alias("user_name"), F.col("remip").alias("remote_ip")).agg(
        F.count("*").alias("failures"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def device_lateness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sending device: logs, late arrivals, clock-ahead rows and the largest lag."""
    ev = events(spark, table_dir).where(F.col("peer_ip").isNotNull() & F.col("event_time").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    ev = ev.select("peer_ip", lag_us.alias("lag_us"))
    return ev.groupBy("peer_ip").agg(
        F.count("*").alias("logs"), F.count_if(F.col("lag_us") > 300_000_000).alias("late_logs"),
        F.count_if(F.col("lag_us") < -3_600_000_000).alias("future_logs"),
        (F.max("lag_us") / 1_000_000).cast("long").alias("max_lag_s"))


def event_selection(spark: SparkSession, table_dir: str, start: str = "2026-02-03 00:00:00",
                    end: str = "2026-02-05 00:00:00", labels: dict | None = None,
                    exclude: dict | None = None, where: Column | str | None = None) -> DataFrame:
    """Events in [start, end) UTC matching label equality / inclusion lists, negations and a predicate.

    A '*' in an inclusion list accepts any value; an absent label passes a negation.
    """
    from emberwall.operators.routing import select_events

    labels = labels if labels is not None else {"route": "traffic", "action": ["deny", "timeout"]}
    exclude = exclude if exclude is not None else {"vd": "vd-guest"}
    where = where if where is not None else F.col("dstport_n").isin(445, 22, 3389)
    ev = events(spark, table_dir)
    out = select_events(ev, start, end, labels, exclude, where)
    return out.select("raw", "event_time", "action", F.col("dstport_n").alias("destination_port"))


# DuckDB statements over the raw tables (views named like the tables) that restate
# results of the jobs above; tests compare each job with its statement.
DENIED_FAN_OUT_SQL = f"""
WITH {FORTIGATE_TYPED},
  agg AS (
    SELECT srcip AS source_ip, count(DISTINCT dstip) AS denied_destinations, count(*) AS denied_logs
    FROM tr WHERE action = 'deny' AND src_ok AND dst_ok AND src_int GROUP BY srcip)
SELECT CAST(row_number() OVER (ORDER BY denied_destinations DESC, source_ip) AS INTEGER) AS rank, *
FROM agg ORDER BY denied_destinations DESC, source_ip LIMIT 20
"""
STREAM_LIST_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT host, type, subtype, vd, CASE WHEN type = 'traffic' THEN logid END AS logid, count(*) AS hits
FROM ev WHERE type IN ('traffic', 'utm', 'event') GROUP BY ALL
"""
ACTION_BREAKDOWN_SQL = f"""
WITH {FORTIGATE_TYPED},
  agg AS (SELECT action, utmaction AS utm_action, count(*) AS logs FROM tr GROUP BY ALL)
SELECT action, utm_action, logs, 100.0 * logs / sum(logs) OVER () AS share FROM agg
"""
DIRECTION_SUMMARY_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT direction, count(*) AS logs, count(DISTINCT sessionid) AS sessions,
  CAST(coalesce(sum(nbytes), 0) AS BIGINT) AS bytes, CAST(coalesce(sum(crscore), 0) AS BIGINT) AS risk
FROM tr GROUP BY direction
"""
TRAFFIC_TIMELINE_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT date_trunc('hour', event_time) AS bucket, direction, count(*) AS logs,
  CAST(coalesce(sum(nbytes), 0) AS BIGINT) AS bytes
FROM tr WHERE event_time IS NOT NULL GROUP BY ALL
"""
TOP_TALKERS_SQL = f"""
WITH {FORTIGATE_TYPED},
  agg AS (SELECT direction, srcip AS source_ip, CAST(coalesce(sum(nbytes), 0) AS BIGINT) AS bytes, count(*) AS logs
          FROM tr WHERE direction IS NOT NULL AND src_ok GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY bytes DESC, logs DESC, source_ip) AS rk FROM agg)
SELECT direction, CAST(rk AS INTEGER) AS rank, source_ip, bytes, logs FROM r WHERE rk <= 10
"""
FAN_OUT_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT srcip AS source_ip, count(DISTINCT dstip) AS destinations, count(DISTINCT dstport) AS destination_ports,
  count(*) AS logs
FROM tr WHERE src_ok AND dst_ok GROUP BY srcip
"""
FLOW_LINKS_SQL = f"""
WITH {FORTIGATE_TYPED},
  e AS (SELECT type, coalesce(action, 'none') AS a, coalesce(subtype, 'none') AS s FROM ev
        WHERE type IN ('traffic', 'utm', 'event'))
SELECT 1 AS stage, type AS from_node, a AS to_node, count(*) AS weight FROM e GROUP BY ALL
UNION ALL
SELECT 2 AS stage, a AS from_node, s AS to_node, count(*) AS weight FROM e GROUP BY ALL
"""
RULE_USAGE_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT host AS observer_hostname, policyid || ' - ' || coalesce(policyname, 'NoRuleName') AS rule_id_name,
  count(*) AS hits, count(*) FILTER (WHERE action = 'deny') AS denied, count(DISTINCT srcip) AS sources,
  min(event_time) AS first_seen, max(event_time) AS last_seen
FROM tr WHERE policyid IS NOT NULL GROUP BY ALL
"""
VPN_LOGIN_FAILURES_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT "user" AS user_name, remip AS remote_ip, count(*) AS failures, min(event_time) AS first_seen,
  max(event_time) AS last_seen
FROM ev WHERE type = 'event' AND subtype = 'vpn' AND action = 'ssl-login-fail' GROUP BY ALL
"""
DEVICE_LATENESS_SQL = f"""
WITH {FORTIGATE_TYPED},
  l AS (SELECT peer_ip, epoch_us(received_at) - epoch_us(event_time) AS lag_us FROM ev
        WHERE peer_ip IS NOT NULL AND event_time IS NOT NULL)
SELECT peer_ip, count(*) AS logs, count(*) FILTER (WHERE lag_us > 300000000) AS late_logs,
  count(*) FILTER (WHERE lag_us < -3600000000) AS future_logs, CAST(trunc(max(lag_us) / 1000000) AS BIGINT) AS max_lag_s
FROM l GROUP BY peer_ip
"""
EVENT_SELECTION_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT raw, event_time, action, dstport AS destination_port FROM ev
WHERE type = 'traffic' AND action IN ('deny', 'timeout') AND (vd IS NULL OR vd <> 'vd-guest')
  AND dstport IN (445, 22, 3389)
  AND event_time >= TIMESTAMP '2026-02-03 00:00:00' AND event_time < TIMESTAMP '2026-02-05 00:00:00'
"""

_CATALOG = """
  cat AS (
    SELECT log_type, field, data_type FROM (
      SELECT *, row_number() OVER (PARTITION BY log_type, field ORDER BY
        list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS INTEGER)) DESC,
        CASE data_type WHEN 'number' THEN 1 WHEN 'ip' THEN 2 WHEN 'date' THEN 3 WHEN 'string' THEN 4 ELSE 5 END) AS rn
      FROM field_types) WHERE rn = 1)"""

FIELD_PROFILE_SQL = f"""
WITH {FORTIGATE_PARSED}, {_CATALOG},
  p AS (SELECT raw, {field('type')} AS log_type, ks, vs, generate_subscripts(ks, 1) AS i FROM fgt),
  last AS (SELECT log_type, ks[i] AS field, vs[i] AS v, raw, i,
             i = len(ks) - list_position(list_reverse(ks), ks[i]) + 1 AS is_last,
             ks FROM p WHERE log_type IN ('traffic', 'utm', 'event')),
  vals AS (SELECT log_type, field,
             CASE WHEN starts_with(v, '"') THEN regexp_extract(v, '^"([^"]*)"?$', 1) ELSE v END AS value
           FROM last WHERE is_last),
  agg AS (SELECT log_type, field, count(*) AS rows, count(*) FILTER (WHERE value <> '') AS non_empty
          FROM vals GROUP BY ALL)
SELECT a.log_type, a.field, a.rows, a.non_empty, c.data_type AS catalog_type
FROM agg a LEFT JOIN cat c ON c.log_type = a.log_type AND c.field = a.field
"""

TOP_DNS_DOMAINS_SQL = f"""
WITH {FORTIGATE_PARSED},
  rules AS (SELECT lower(regexp_replace(suffix, '^[.*]+|\\.+$', '', 'g')) AS suffix,
              max(CASE WHEN lower(kind) = 'plain' THEN 1 ELSE 0 END) AS plain,
              max(CASE WHEN lower(kind) = 'wildcard' THEN 1 ELSE 0 END) AS wildcard,
              max(CASE WHEN lower(kind) = 'exception' THEN 1 ELSE 0 END) AS exception
            FROM domain_suffixes GROUP BY 1),
  q AS (SELECT regexp_replace(lower({field('qname')}), '\\.$', '') AS name, {field('srcip')} AS srcip,
          {field('action')} AS action FROM fgt
        WHERE {field('type')} = 'utm' AND {field('subtype')} = 'dns' AND {field('qname')} IS NOT NULL),
  names AS (SELECT DISTINCT name, string_split(name, '.') AS labels FROM q),
  cands AS (SELECT name, labels, k, array_to_string(list_slice(labels, len(labels) - k + 1, len(labels)), '.') AS cand
            FROM (SELECT name, labels, unnest(range(1, len(labels) + 2)) AS k FROM names)),
  flags AS (SELECT c.name, c.labels, c.k, coalesce(r.plain, 0) AS p, coalesce(r.wildcard, 0) AS w,
              coalesce(r.exception, 0) AS e FROM cands c LEFT JOIN rules r ON r.suffix = c.cand
            WHERE c.k <= len(c.labels)),
  best AS (SELECT f.name, any_value(f.labels) AS labels,
             max(CASE WHEN f.e = 1 THEN f.k - 1 END) AS exc,
             max(CASE WHEN f.p = 1 OR (f.k > 1 AND EXISTS (SELECT 1 FROM flags g WHERE g.name = f.name AND g.k = f.k - 1
                                                            AND g.w = 1)) THEN f.k END) AS hit
           FROM flags f GROUP BY f.name),
  reg AS (SELECT name, CASE WHEN len(labels) > coalesce(exc, hit, 1)
                            THEN array_to_string(list_slice(labels, len(labels) - coalesce(exc, hit, 1),
                                                            len(labels)), '.') END AS registered_domain
          FROM best WHERE name <> '' AND NOT {is_valid_ip('name')}),
  agg AS (SELECT r.registered_domain, count(*) AS queries, count(DISTINCT q.srcip) AS askers,
            count(*) FILTER (WHERE q.action = 'block') AS blocked
          FROM q JOIN reg r ON r.name = q.name WHERE r.registered_domain IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY queries DESC, registered_domain) AS INTEGER) AS rank, registered_domain,
  queries, askers, blocked
FROM agg ORDER BY queries DESC, registered_domain LIMIT 50
"""
