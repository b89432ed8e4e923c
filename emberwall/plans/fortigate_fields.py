"""Field-level FortiGate jobs: parsing, classification and per-event enrichment.

Every job reads the raw FortiGate table (plus the lookup tables it names) and
returns one row per qualifying log line; none of them shuffles except the
distinct address list and the size-checked lookup joins.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.flow import community_id_from_keys
from emberwall.functions.kv import entries_to_map, get, split_list, to_long
from emberwall.functions.times import local_calendar as calendar_cols
from emberwall.functions.times import local_time_to_utc, utc_date
from emberwall.operators import enrich, lookups
from emberwall.operators.fortigate import boundary, fortigate_events, with_fields
from emberwall.sources.feed import append_new_files, feed_id, holds_all, landed_files
from emberwall.sources.tables import read_table, shared_dir, stored, table_path
from emberwall.plans.sql_text import (_HEADER, APPLIANCE_BODIES, FORTIGATE_PARSED, FORTIGATE_TYPED, PANOS_CELLS, _sq,
                                      checked_sum, event_time_sql, field, is_valid_ip, kv_lists, locality, long_field,
                                      plain_field, semicolon_lists)

_TYPES = ["traffic", "utm", "event"]


def _source_digest(*modules) -> str:
    """Digest of the parsing code, so a stored event table is rebuilt whenever the rules change."""
    import inspect

    h = hashlib.sha1()
    for m in modules:
        h.update(inspect.getsource(m).encode("utf-8"))
    return h.hexdigest()[:12]


def _parser_version() -> str:
    import sys

    from emberwall.functions import flow, ip, kv, syslog, times
    from emberwall.operators import fortigate

    return _source_digest(fortigate, ip, kv, syslog, times, flow, sys.modules[__name__])


_PARSER_VERSION = _parser_version()
# Compressed raw lines that one task parses and stores.
TASK_BYTES = 32 << 20


def stored_columns(raw: DataFrame) -> DataFrame:
    """Typed events as the event table keeps them, with the UTC date of each."""
    ev = fortigate_events(raw)
    # the message is the tail of the raw line: store where it starts instead of a second copy
    start = (F.length("raw") - F.length("message")).alias("message_offset")
    return ev.select(*[c for c in ev.columns if c not in ("fields", "pairs", "hot", "message")], start, utc_date(F.col("event_time")).alias("event_date"))


def parsing_tasks(files: list[tuple[int, str, int]], cores: int) -> int | None:
    """Tasks to deal the lines of landed files to; None if there are enough files for all cores.

    A few large files are read by fewer tasks than can parse them. No task gets much more
    than TASK_BYTES of them, since it keeps a writer open for each partition it meets.
    """
    return max(cores, sum(size for _, _, size in files) // TASK_BYTES) if len(files) < cores else None


def events(spark: SparkSession, table_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed FortiGate events of the folder's raw table.

    They are kept in an event table under the shared folder that grows with the
    raw one: each call parses the raw files that are new since the last, whoever made
    it. The table is partitioned by route (traffic, utm, event, _unmatched) and
    event_date, so filters on them skip whole partitions and others reach the scan.

    Reports that need few columns name them, route among them. Unless the table holds
    all files already, these are kept in a narrower table of their own, since most of
    the time goes into making and storing the others.
    """
    path = table_path(table_dir, "fgt_log")
    files = landed_files(spark, path)
    table = os.path.join(shared_dir(spark), "emberwall", "feeds", f"fortigate-{_PARSER_VERSION}-{feed_id(files)}")
    tasks = parsing_tasks(files, spark.sparkContext.defaultParallelism)
    if columns:
        if not holds_all(spark, table, files):
            narrow = f"{table}-{hashlib.sha1(repr(columns).encode()).hexdigest()[:8]}"
            append_new_files(spark, path, narrow, lambda raw: stored_columns(raw).select(*columns, "event_date"), ["route", "event_date"], tasks, files=files)
            table = narrow
        return spark.read.parquet(f"{table}/events").select(*columns)
    kept = append_new_files(spark, path, table, stored_columns, ["route", "event_date"], tasks, files=files)
    # the message, its pairs and their map are rebuilt only by jobs that use them
    message = F.substring(F.col("raw"), F.col("message_offset") + 1, 1 << 30)
    return with_fields(kept.select(*[c for c in kept.columns if c != "message_offset"], message.alias("message")))


def syslog_envelope(spark: SparkSession, table_dir: str) -> DataFrame:
    """Priority, facility, severity, header time, host and message of each line."""
    df = events(spark, table_dir)
    return df.select("raw", "priority", "facility", "severity", "header_time", "host", "message")


def kv_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quote-aware key=value map of each message (last repeated key wins)."""
    return events(spark, table_dir).select("raw", "fields")


def nested_kv(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pipe-separated rawdata value expanded into its own map (dashes in keys become underscores)."""
    ev = events(spark, table_dir).where(F.col("rawdata").isNotNull())
    items = F.filter(F.split(F.col("rawdata"), r"\|", -1), lambda x: x.contains("="))
    entries = F.transform(items, lambda it: F.struct(
        F.replace(F.substring_index(it, "=", 1), F.lit("-"), F.lit("_")).alias("k"),
        F.substring(it, F.instr(it, "=") + 1, 1 << 30).alias("v")))
    return ev.select("raw", entries_to_map(entries).alias("rawdata"))


def ip_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct source or destination address text with its family and address class."""
    ev = events(spark, table_dir)
    ips = (ev.select(F.col("srcip").alias("ip")).union(ev.select(F.col("dstip").alias("ip")))
           .where(F.col("ip").isNotNull()).distinct())
    keyed = ipf.add_ip_keys(ips, {"a": "ip"})
    return keyed.select("ip", F.col("a_fam").alias("family"),
                        ipf.ip_class_from_key(F.col("a_hex"), F.col("a_fam")).alias("class"))


def traffic_direction(spark: SparkSession, table_dir: str) -> DataFrame:
    """internal / outbound / inbound / external per traffic log from its two endpoints."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic")
    return ev.select("raw", "source_internal", "destination_internal", "direction")


def ip_locality(spark: SparkSession, table_dir: str) -> DataFrame:
    """IPv4 locality of source, destination and both NAT addresses of traffic logs."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic")
    keyed = ipf.add_ip_keys(ev.select("raw", "srcip", "dstip", "transip", "tranip"),
                            {"s": "srcip", "d": "dstip", "sn": "transip", "dn": "tranip"})
    return keyed.select(
        "raw",
        *[ipf.locality_from_key(F.col(f"{p}_hex"), F.col(f"{p}_fam")).alias(name)
          for p, name in [("s", "source_locality"), ("d", "destination_locality"),
                          ("sn", "source_nat_locality"), ("dn", "destination_nat_locality")]])


def community_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Community ID v1 (seed 0) of every traffic log."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic")
    cid = community_id_from_keys(F.col("src_hex"), F.col("src_fam"), F.col("dst_hex"), F.col("dst_fam"),
                                 F.col("proto_n"), F.col("srcport_n"), F.col("dstport_n"),
                                 F.col("icmptype_n"), F.col("icmpcode_n"))
    return ev.select("raw", cid.alias("community_id"))


def flow_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Byte and packet totals and duration in nanoseconds of every traffic log."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic")
    return ev.select("raw", F.col("sentbyte_n").alias("source_bytes"), F.col("rcvdbyte_n").alias("destination_bytes"),
                     "network_bytes", F.col("sentpkt_n").alias("source_packets"),
                     F.col("rcvdpkt_n").alias("destination_packets"), "network_packets", "duration_ns")


def flow_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """transport/port label, rule id-name label and short log id of each FortiGate event."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    ev = lookups.add_transport(ev, read_table(spark, table_dir, "ip_protocols"), "proto_n")
    tp = F.when(F.col("transport").isNotNull() & F.col("dstport").isNotNull(),
                F.concat(F.col("transport"), F.lit("/"), F.col("dstport")))
    short = F.when(F.col("logid").isNotNull(), F.substring(F.col("logid"), -6, 6))
    return ev.select("raw", "transport", tp.alias("transport_port"), "rule_id_name", short.alias("log_id_short"))


def event_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event kind, category and type list of traffic and UTM logs."""
    ev = events(spark, table_dir).where(F.col("route").isin("traffic", "utm"))
    return enrich.event_classes(ev).select("raw", "kind", "category", "types")


def event_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """UTC event time from local date/time/zone, the default-zone flag and event start."""
    return events(spark, table_dir).select("raw", "event_time", "tz_defaulted", "event_start")


def local_calendar(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hour, weekday and Monday-based week number at the device's own clock."""
    ev = events(spark, table_dir)
    cal = calendar_cols(F.col("date"), F.col("time"))
    ok = local_time_to_utc(F.col("date"), F.col("time"), F.lit("+0000")).isNotNull()
    return ev.where(ok).select("raw", cal["local_hour"].alias("local_hour"),
                               cal["local_weekday"].alias("local_weekday"), cal["local_week"].alias("local_week"))


def url_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scheme, user, domain, port, path, query and fragment of logged URLs."""
    ev = events(spark, table_dir).where(F.col("url").isNotNull())
    p = enrich.url_parts(F.col("url"), F.col("hostname"))
    return ev.select(F.col("url").alias("original"), *[p[k].alias(k) for k in
                     ["scheme", "user", "domain", "port", "path", "query", "fragment"]])


def related_entities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct addresses and user names each event mentions."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    return enrich.related_entities(ev).select("raw", "related_ip", "related_user")


def route_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """traffic / utm / event route of every line; everything else goes to '_unmatched'."""
    return events(spark, table_dir).select("raw", "received_at", "route")


def stream_identity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream id from the low-cardinality labels of each event."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    return ev.select("raw", enrich.stream_id(ev).alias("stream_id"))


def reject_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Failure tags and the rejected flag of every line; rejected lines are also written to a table of their own."""
    tagged = enrich.reject_tags(events(spark, table_dir)).select("raw", "tags", "rejected")
    return tagged.where(~F.col("rejected")).union(stored(spark, tagged.where("rejected"), "fortigate_rejects"))


def provenance_stamp(spark: SparkSession, table_dir: str, tags: list[str] | None = None) -> DataFrame:
    """Creation time, one ingest time per run and constant deployment tags."""
    ev = read_table(spark, table_dir, "fgt_log")
    out = enrich.provenance(ev, tags or ["tenant-a"], F.current_timestamp())
    return out.select("raw", "event_created", "event_ingested", "tags")


def service_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Service category of each traffic log from transport and destination port."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic")
    ev = lookups.add_transport(ev, read_table(spark, table_dir, "ip_protocols"), "proto_n")
    ev = lookups.add_service_category(ev, read_table(spark, table_dir, "port_categories"), "transport", "dstport_n")
    return ev.select("raw", "transport", F.col("dstport_n").alias("destination_port"), "category")


def geo_enrichment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Country, city, AS and org of public source (NAT preferred) and destination addresses."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic")
    keyed = ipf.add_ip_keys(ev.select("raw", "srcip", "transip", "src_hex", "src_fam", "dst_hex", "dst_fam"), {"nat": "transip"})
    public = {p: ipf.ip_class_from_key(F.col(f"{p}_hex"), F.col(f"{p}_fam")) == "public" for p in ["src", "dst", "nat"]}
    sides = keyed.select(
        "raw", F.when(public["nat"], F.col("transip")).when(public["src"], F.col("srcip")).alias("source_lookup_ip"),
        F.when(public["nat"], F.col("nat_hex")).when(public["src"], F.col("src_hex")).alias("source_key"),
        F.when(public["dst"], F.col("dst_hex")).alias("destination_key"))
    out = lookups.longest_prefix_lookups(sides, [("source_key", "source_"), ("destination_key", "destination_")],
                                         read_table(spark, table_dir, "geo_blocks"), ["country", "city", "asn", "org"])
    return out.select("raw", "source_lookup_ip", "source_country", "source_asn", "destination_country",
                      "destination_city", "destination_asn", "destination_org")


def asset_context(spark: SparkSession, table_dir: str) -> DataFrame:
    """Site role and criticality of source and destination by the longest matching range."""
    ev = events(spark, table_dir).where(F.col("route") == "traffic").select("raw", "src_hex", "dst_hex")
    out = lookups.longest_prefix_lookups(ev, [("src_hex", "source_"), ("dst_hex", "destination_")],
                                         read_table(spark, table_dir, "asset_ranges"), ["role", "critical"])
    return out.select("raw", "source_role", "source_critical", "destination_role", "destination_critical")


def registered_domains(spark: SparkSession, table_dir: str) -> DataFrame:
    """Public suffix, registered domain and subdomain of DNS question or web host names."""
    ev = events(spark, table_dir).where(F.col("qname").isNotNull() | F.col("hostname").isNotNull())
    name = F.regexp_replace(F.lower(F.coalesce(F.col("qname"), F.col("hostname"))), r"\.$", "")
    ev = ev.select("raw", name.alias("name"))
    out = lookups.add_registered_domain(ev, "name", read_table(spark, table_dir, "domain_suffixes"))
    return out.select("raw", "name", "suffix", "registered_domain", "subdomain")


def protocol_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Protocol number and transport name of FortiGate and PAN-OS flow logs."""
    from emberwall.operators.panos import panos_records

    protos = read_table(spark, table_dir, "ip_protocols")
    fg = boundary(events(spark, table_dir), {"proto": F.col("fields").getItem("proto")}).where(F.col("proto").isNotNull())
    fg = lookups.add_transport(fg, protos, "proto_n")
    fg = fg.select(F.lit("fortigate").alias("product"), "raw", F.col("proto_n").alias("iana_number"), "transport")
    pa = panos_records(read_table(spark, table_dir, "panos_log")).where(F.col("log_type").isin("TRAFFIC", "THREAT"))
    pa = pa.select("raw", F.nullif(F.lower(F.col("f").getItem(28)), F.lit("")).alias("transport"))
    pa = lookups.add_protocol_number(pa, protos, "transport")
    pa = pa.select(F.lit("panos").alias("product"), "raw", "iana_number", "transport")
    return fg.unionByName(pa)


def protocol_lookup_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """The protocol table, validated (numbers 0..255, unique), with blank keywords as NULL."""
    table = lookups.protocol_table(read_table(spark, table_dir, "ip_protocols"))
    lookups.validate_protocols(table)
    return table.select("number", "keyword", "transport")


def _catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """(log_type, field) -> data_type at the newest version, ties by number, ip, date, string."""
    from pyspark.sql.window import Window

    ft = read_table(spark, table_dir, "field_types")
    vkey = F.array_join(F.transform(F.split("version", r"\."), lambda x: F.lpad(x, 6, "0")), ".")
    order = (F.when(F.col("data_type") == "number", 1).when(F.col("data_type") == "ip", 2)
             .when(F.col("data_type") == "date", 3).when(F.col("data_type") == "string", 4).otherwise(5))
    w = Window.partitionBy("log_type", "field").orderBy(vkey.desc(), order.asc())
    return (ft.select("log_type", "field", "data_type", F.row_number().over(w).alias("rn"))
            .where("rn = 1").drop("rn"))


def catalog_typing(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per (event, vendor field) typed by the field catalog."""
    ev = events(spark, table_dir).where((F.col("route") != "_unmatched"))
    pairs = boundary(ev, {"parsed": F.col("fields")}).select("raw", F.col("type").alias("log_type"), F.explode("parsed").alias("field", "value"))
    cat = (_catalog(spark, table_dir).select(
        F.col("log_type").alias("__lt"), F.col("field").alias("__f"), F.col("data_type").alias("__dt")))
    j = pairs.join(cat, (F.col("log_type") == F.col("__lt")) & (F.col("field") == F.col("__f")), "left")
    dt = F.coalesce(F.col("__dt"), F.lit("string"))
    v = F.col("value")
    return j.select(
        "raw", "log_type", "field", dt.alias("data_type"),
        F.when(dt == "number", to_long(v)).alias("as_long"),
        F.when((dt == "ip") & ipf.is_ip(v), v).alias("as_ip"),
        F.when(dt.isin("string", "date"), v).alias("as_text"),
    )


def list_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delimited list fields as trimmed arrays: DNS answers, EDR rules and MACs, mail dispositions."""
    from emberwall.operators.appliances import appliance_fields

    ev = events(spark, table_dir).where((F.col("route") == "utm") & (F.col("subtype") == "dns")
                                        & F.col("ipaddr").isNotNull())
    dns = ev.select("raw", F.lit("dns_answers").alias("source"), split_list(F.col("ipaddr"), ",").alias("items"))
    app = appliance_fields(read_table(spark, table_dir, "appliance_log"))
    edr = app.where(F.col("listener") == "fortiedr")
    rules = edr.where(get(F.col("fields"), "Rules List").isNotNull()).select(
        "raw", F.lit("edr_rules").alias("source"), split_list(get(F.col("fields"), "Rules List"), ",").alias("items"))
    macs = edr.where(get(F.col("fields"), "MAC Address").isNotNull()).select(
        "raw", F.lit("edr_macs").alias("source"), split_list(get(F.col("fields"), "MAC Address"), ",").alias("items"))
    mail = app.where((F.col("listener") == "fortimail") & get(F.col("fields"), "disposition").isNotNull()).select(
        "raw", F.lit("mail_disposition").alias("source"),
        split_list(get(F.col("fields"), "disposition"), ";").alias("items"))
    out = dns.unionByName(rules).unionByName(macs).unionByName(mail)
    return out.select("raw", "source", "items", F.size("items").alias("item_count"))


def user_agent_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Browser, OS and device class of every distinct HTTP user agent, with how many logs carry it.

    Agents come from FortiGate web logs and FortiWeb requests; each distinct
    string is classified once, by the folder's rule table, not once per log.
    """
    from emberwall.operators.appliances import appliance_fields

    fg = events(spark, table_dir).where(F.col("agent").isNotNull()).select(F.col("agent").alias("user_agent"))
    web = appliance_fields(read_table(spark, table_dir, "appliance_log").where(F.col("listener") == "fortiweb"))
    web = web.select(get(F.col("fields"), "http_agent").alias("user_agent")).where(F.col("user_agent").isNotNull())
    counts = fg.unionByName(web).groupBy("user_agent").agg(F.count("*").alias("logs"))
    classes = enrich.classify_user_agents(counts, read_table(spark, table_dir, "user_agent_rules"))
    return classes.select("user_agent", "browser", "os", "device", "logs")


# DuckDB statements over the raw tables (views named like the tables) that restate
# results of the jobs above; tests compare each job with its statement.
ROUTE_EVENTS_SQL = f"""
WITH {FORTIGATE_PARSED}
SELECT raw, received_at,
  CASE WHEN {field('type')} IN ('traffic', 'utm', 'event') THEN {field('type')} ELSE '_unmatched' END AS route
FROM fgt
"""
EVENT_TIME_SQL = f"""
WITH {FORTIGATE_PARSED}
SELECT raw, {event_time_sql()} AS event_time,
  CASE WHEN {event_time_sql()} IS NOT NULL THEN {field('tz')} IS NULL END AS tz_defaulted,
  CASE WHEN regexp_full_match({field('eventtime')}, '[0-9]+')
       THEN make_timestamp(CAST(substr({field('eventtime')}, 1, 13) AS BIGINT) * 1000) END AS event_start
FROM fgt
"""
FLOW_LABELS_SQL = f"""
WITH {FORTIGATE_PARSED},
  protos AS (SELECT number, lower(nullif(trim(keyword), '')) AS transport FROM ip_protocols),
  e AS (SELECT raw, {field('type')} AS type, {long_field('proto')} AS proto, {field('dstport')} AS dstport,
               {field('policyid')} AS policyid, {field('policyname')} AS policyname, {field('logid')} AS logid
        FROM fgt)
SELECT raw, p.transport,
  CASE WHEN p.transport IS NOT NULL AND dstport IS NOT NULL THEN p.transport || '/' || dstport END AS transport_port,
  CASE WHEN policyid IS NOT NULL THEN policyid || ' - ' || coalesce(policyname, 'NoRuleName') END AS rule_id_name,
  CASE WHEN logid IS NOT NULL THEN right(logid, 6) END AS log_id_short
FROM e LEFT JOIN protos p ON p.number = e.proto
WHERE type IN ('traffic', 'utm', 'event')
"""
STREAM_IDENTITY_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT raw, concat_ws(',', CASE WHEN host IS NOT NULL THEN 'host=' || host END,
                       CASE WHEN type = 'traffic' AND logid IS NOT NULL THEN 'logid=' || logid END,
                       CASE WHEN subtype IS NOT NULL THEN 'subtype=' || subtype END,
                       'type=' || type,
                       CASE WHEN vd IS NOT NULL THEN 'vd=' || vd END) AS stream_id
FROM ev WHERE type IN ('traffic', 'utm', 'event')
"""
TRAFFIC_DIRECTION_SQL = f"""
WITH {FORTIGATE_TYPED}
SELECT raw, CASE WHEN src_ok AND dst_ok THEN src_int END AS source_internal,
  CASE WHEN src_ok AND dst_ok THEN dst_int END AS destination_internal, direction
FROM tr
"""
PROTOCOL_LOOKUP_LOAD_SQL = """
SELECT number, nullif(trim(keyword), '') AS keyword, lower(nullif(trim(keyword), '')) AS transport FROM ip_protocols
"""

LOCAL_CALENDAR_SQL = f"""
WITH {FORTIGATE_PARSED},
  c AS (SELECT raw, {field('date')} AS d, {field('time')} AS t FROM fgt),
  ok AS (SELECT raw, TRY_CAST(d || ' ' || t AS TIMESTAMP) AS ts FROM c
         WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(t, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT raw, strftime(ts, '%H') AS local_hour, strftime(ts, '%A') AS local_weekday, strftime(ts, '%W') AS local_week
FROM ok WHERE ts IS NOT NULL
"""

IP_LOCALITY_SQL = f"""
WITH {FORTIGATE_PARSED}
SELECT raw, {locality(field('srcip'))} AS source_locality, {locality(field('dstip'))} AS destination_locality,
  {locality(field('transip'))} AS source_nat_locality, {locality(field('tranip'))} AS destination_nat_locality
FROM fgt WHERE {field('type')} = 'traffic'
"""

FLOW_METRICS_SQL = f"""
WITH {FORTIGATE_PARSED},
  m AS (SELECT raw, {long_field('sentbyte')} AS sb, {long_field('rcvdbyte')} AS rb, {long_field('sentpkt')} AS sp,
          {long_field('rcvdpkt')} AS rp, {long_field('duration')} AS d FROM fgt WHERE {field('type')} = 'traffic')
SELECT raw, sb AS source_bytes, rb AS destination_bytes, {checked_sum('sb', 'rb')} AS network_bytes,
  sp AS source_packets, rp AS destination_packets, {checked_sum('sp', 'rp')} AS network_packets,
  TRY_CAST(CAST(d AS HUGEINT) * 1000000000 AS BIGINT) AS duration_ns
FROM m
"""

SERVICE_CATEGORIES_SQL = f"""
WITH {FORTIGATE_PARSED},
  protos AS (SELECT number, lower(nullif(trim(keyword), '')) AS transport FROM ip_protocols),
  pc AS (SELECT DISTINCT lower(transport) AS t, port, category FROM port_categories),
  e AS (SELECT raw, {long_field('proto')} AS proto, {long_field('dstport')} AS dstport FROM fgt
        WHERE {field('type')} = 'traffic'),
  t AS (SELECT e.*, p.transport FROM e LEFT JOIN protos p ON p.number = e.proto)
SELECT raw, transport, dstport AS destination_port,
  CASE WHEN transport IS NULL THEN NULL
       ELSE coalesce((SELECT any_value(category) FROM pc WHERE pc.t = t.transport AND pc.port = t.dstport
                      AND t.transport IN ('tcp', 'udp')),
                     (SELECT any_value(category) FROM pc WHERE pc.t = t.transport AND pc.port IS NULL
                      AND t.transport NOT IN ('tcp', 'udp')),
                     'uncategorized') END AS category
FROM t
"""

REJECT_SPLIT_SQL = f"""
WITH {FORTIGATE_PARSED},
  r AS (SELECT raw, hdr = '' AS env_fail, len(ks) = 0 AS kv_fail, {event_time_sql()} IS NULL AS time_fail,
          {event_time_sql()} IS NOT NULL AND {field('tz')} IS NULL AS tz_def FROM fgt)
SELECT raw,
  list_filter(['_envelope_failure', '_kv_failure', '_time_failure', '_tz_defaulted'],
              lambda x, i: [env_fail, kv_fail, time_fail, tz_def][i]) AS tags,
  env_fail OR kv_fail OR time_fail AS rejected
FROM r
"""

EVENT_CLASSES_SQL = f"""
WITH {FORTIGATE_PARSED},
  e AS (SELECT raw, {field('type')} AS type, {field('subtype')} AS subtype, {field('action')} AS action,
          {field('utmaction')} AS utmaction, {field('app')} AS app, {field('crscore')} AS crscore FROM fgt)
SELECT raw, CASE WHEN crscore IS NOT NULL THEN 'alert' ELSE 'event' END AS kind,
  CASE WHEN type = 'traffic' THEN 'network'
       ELSE CASE subtype WHEN 'virus' THEN 'malware' WHEN 'webfilter' THEN 'web' WHEN 'waf' THEN 'web'
                         WHEN 'ips' THEN 'intrusion_detection' WHEN 'ssl' THEN 'certificate' WHEN 'dlp' THEN 'file'
                         WHEN 'file-filter' THEN 'file' WHEN 'cifs' THEN 'file' WHEN 'emailfilter' THEN 'email' END
  END AS category,
  CASE WHEN type = 'traffic' THEN list_filter(['connection',
         CASE WHEN action = 'deny' OR utmaction = 'block' THEN 'denied' ELSE 'allowed' END,
         CASE WHEN action = 'start' THEN 'start' ELSE 'end' END,
         CASE WHEN action IN ('dns', 'ip-conn') THEN 'error' END,
         CASE WHEN app IS NOT NULL THEN 'protocol' END], lambda x: x IS NOT NULL)
       ELSE CASE WHEN action IN ('pass', 'detected', 'passthrough', 'permit', 'monitored') THEN ['allowed']
                 WHEN action IN ('block', 'blocked', 'dropped') THEN ['denied'] ELSE []::VARCHAR[] END
  END AS types
FROM e WHERE type IN ('traffic', 'utm')
"""

_ABSOLUTE_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#(.*))?$"
_RELATIVE_URL = r"^(/[^?#]*)(?:\?([^#]*))?(?:#(.*))?$"

URL_PARTS_SQL = f"""
WITH {FORTIGATE_PARSED},
  u AS (SELECT {field('url')} AS url, {field('hostname')} AS hostname FROM fgt),
  k AS (SELECT url, hostname, regexp_matches(url, '{_ABSOLUTE_URL}') AS abs,
          NOT regexp_matches(url, '{_ABSOLUTE_URL}') AND regexp_matches(url, '{_RELATIVE_URL}') AS rel
        FROM u WHERE url IS NOT NULL)
SELECT url AS original,
  CASE WHEN abs THEN lower(nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 1), '')) END AS scheme,
  CASE WHEN abs THEN nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 2), '') END AS "user",
  CASE WHEN abs THEN nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 3), '') ELSE hostname END AS domain,
  CASE WHEN abs THEN TRY_CAST(nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 4), '') AS INTEGER) END AS port,
  CASE WHEN abs THEN nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 5), '')
       WHEN rel THEN nullif(regexp_extract(url, '{_RELATIVE_URL}', 1), '') END AS path,
  CASE WHEN abs THEN nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 6), '')
       WHEN rel THEN nullif(regexp_extract(url, '{_RELATIVE_URL}', 2), '') END AS query,
  CASE WHEN abs THEN nullif(regexp_extract(url, '{_ABSOLUTE_URL}', 7), '')
       WHEN rel THEN nullif(regexp_extract(url, '{_RELATIVE_URL}', 3), '') END AS fragment
FROM k
"""

CATALOG_TYPING_SQL = f"""
WITH {FORTIGATE_PARSED},
  cat AS (
    SELECT log_type, field, data_type FROM (
      SELECT *, row_number() OVER (PARTITION BY log_type, field ORDER BY
        list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS INTEGER)) DESC,
        CASE data_type WHEN 'number' THEN 1 WHEN 'ip' THEN 2 WHEN 'date' THEN 3 WHEN 'string' THEN 4 ELSE 5 END) AS rn
      FROM field_types) WHERE rn = 1),
  p AS (SELECT raw, {field('type')} AS log_type, ks, vs, generate_subscripts(ks, 1) AS i FROM fgt),
  last AS (SELECT raw, log_type, ks[i] AS field,
             CASE WHEN starts_with(vs[i], '"') THEN regexp_extract(vs[i], '^"([^"]*)"?$', 1) ELSE vs[i] END AS value
           FROM p WHERE log_type IN ('traffic', 'utm', 'event')
             AND i = len(ks) - list_position(list_reverse(ks), ks[i]) + 1),
  typed AS (SELECT l.*, coalesce(c.data_type, 'string') AS data_type
            FROM last l LEFT JOIN cat c ON c.log_type = l.log_type AND c.field = l.field)
SELECT raw, log_type, field, data_type,
  CASE WHEN data_type = 'number' AND regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END
    AS as_long,
  CASE WHEN data_type = 'ip' AND {is_valid_ip('value')} THEN value END AS as_ip,
  CASE WHEN data_type IN ('string', 'date') THEN value END AS as_text
FROM typed
"""

_UNQUOTED_VS = "list_transform(vs, lambda v: CASE WHEN starts_with(v, '\"') THEN regexp_extract(v, '^\"([^\"]*)\"?$', 1) ELSE v END)"

KV_PAIRS_SQL = f"""
WITH {FORTIGATE_PARSED},
  u AS (SELECT raw, ks, {_UNQUOTED_VS} AS uv FROM fgt)
SELECT raw,
  map(list_filter(ks, lambda k, i: i = len(ks) - list_position(list_reverse(ks), k) + 1),
      list_filter(uv, lambda v, i: i = len(ks) - list_position(list_reverse(ks), ks[i]) + 1)) AS fields
FROM u
"""

NESTED_KV_SQL = f"""
WITH {FORTIGATE_PARSED},
  r AS (SELECT raw, {field('rawdata')} AS rawdata FROM fgt),
  items AS (SELECT raw, list_filter(string_split(rawdata, '|'), lambda x: contains(x, '=')) AS it FROM r
            WHERE rawdata IS NOT NULL),
  kv AS (SELECT raw, list_transform(it, lambda x: replace(split_part(x, '=', 1), '-', '_')) AS k,
           list_transform(it, lambda x: substr(x, strpos(x, '=') + 1)) AS v FROM items)
SELECT raw,
  map(list_filter(k, lambda x, i: i = len(k) - list_position(list_reverse(k), x) + 1),
      list_filter(v, lambda y, i: i = len(k) - list_position(list_reverse(k), k[i]) + 1)) AS rawdata
FROM kv
"""

SYSLOG_ENVELOPE_SQL = f"""
WITH {FORTIGATE_PARSED},
  g AS (SELECT raw, received_at, hdr, message, host,
          regexp_extract(hdr, {_sq(_HEADER)}, 1) AS pri, regexp_extract(hdr, {_sq(_HEADER)}, 2) AS ts,
          regexp_extract(hdr, {_sq(_HEADER)}, 4) AS mon, regexp_extract(hdr, {_sq(_HEADER)}, 5) AS dd,
          regexp_extract(hdr, {_sq(_HEADER)}, 6) AS hh, regexp_extract(hdr, {_sq(_HEADER)}, 7) AS mi,
          regexp_extract(hdr, {_sq(_HEADER)}, 8) AS ss FROM fgt)
SELECT raw, CAST(nullif(pri, '') AS INTEGER) AS priority, CAST(nullif(pri, '') AS INTEGER) // 8 AS facility,
  CAST(nullif(pri, '') AS INTEGER) % 8 AS severity,
  CASE WHEN ts NOT IN ('', '-') THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
                                                               THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ))
       WHEN mon <> '' THEN TRY_CAST(make_timestamp(year(timezone('UTC', received_at)),
                                                (strpos('JanFebMarAprMayJunJulAugSepOctNovDec', mon) + 2) // 3,
                                                CAST(dd AS BIGINT), CAST(hh AS BIGINT), CAST(mi AS BIGINT),
                                                CAST(ss AS DOUBLE)) AS TIMESTAMP) END AS header_time,
  host, message
FROM g
"""

RELATED_ENTITIES_SQL = f"""
WITH {FORTIGATE_PARSED},
  e AS (SELECT raw, {field('type')} AS type,
          list_concat([{field('srcip')}, {field('dstip')}, {field('transip')}, {field('tranip')}, {field('remip')}],
                      coalesce(list_filter(list_transform(string_split({field('ipaddr')}, ','), lambda x: trim(x)),
                                           lambda x: x <> ''), [])) AS ips,
          [{field('user')}, {field('unauthuser')}, {field('dstuser')}] AS users FROM fgt),
  f AS (SELECT raw, list_filter(ips, lambda x: x IS NOT NULL AND {is_valid_ip('x')}) AS vi,
          list_filter(users, lambda x: x IS NOT NULL AND x <> '') AS vu FROM e WHERE type IN ('traffic', 'utm', 'event'))
SELECT raw, list_filter(vi, lambda x, i: list_position(vi, x) = i) AS related_ip,
  list_filter(vu, lambda x, i: list_position(vu, x) = i) AS related_user
FROM f
"""

PROTOCOL_NAMES_SQL = f"""
WITH {FORTIGATE_PARSED}, {PANOS_CELLS},
  protos AS (SELECT number, lower(nullif(trim(keyword), '')) AS transport FROM ip_protocols),
  fg AS (SELECT raw, {long_field('proto')} AS iana_number FROM fgt
         WHERE list_position(ks, 'proto') IS NOT NULL),
  pa AS (SELECT raw, lower(nullif(c[29], '')) AS transport FROM shifted WHERE c[3] IN ('TRAFFIC', 'THREAT'))
SELECT 'fortigate' AS product, fg.raw, fg.iana_number, p.transport FROM fg LEFT JOIN protos p ON p.number = fg.iana_number
UNION ALL
SELECT 'panos' AS product, pa.raw, CAST(p.number AS BIGINT) AS iana_number, pa.transport
FROM pa LEFT JOIN protos p ON p.transport = pa.transport
"""

LIST_FIELDS_SQL = f"""
WITH {FORTIGATE_PARSED}, {APPLIANCE_BODIES},
  edr AS (SELECT raw, {semicolon_lists('edr_body')} FROM app WHERE listener = 'fortiedr'),
  mail AS (SELECT raw, {kv_lists('body')} FROM app WHERE listener = 'fortimail'),
  src AS (
    SELECT raw, 'dns_answers' AS source, {field('ipaddr')} AS text, ',' AS sep FROM fgt
      WHERE {field('type')} = 'utm' AND {field('subtype')} = 'dns' AND {field('ipaddr')} IS NOT NULL
    UNION ALL SELECT raw, 'edr_rules', {plain_field('Rules List')}, ',' FROM edr WHERE {plain_field('Rules List')} IS NOT NULL
    UNION ALL SELECT raw, 'edr_macs', {plain_field('MAC Address')}, ',' FROM edr WHERE {plain_field('MAC Address')} IS NOT NULL
    UNION ALL SELECT raw, 'mail_disposition', {field('disposition')}, ';' FROM mail WHERE {field('disposition')} IS NOT NULL),
  items AS (SELECT raw, source,
              list_filter(list_transform(string_split(text, sep), lambda x: trim(x)), lambda x: x <> '') AS items FROM src)
SELECT raw, source, items, CAST(len(items) AS INTEGER) AS item_count FROM items
"""
