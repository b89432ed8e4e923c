"""Jobs over PAN-OS and the other security appliances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.kv import get, split_list, to_long
from emberwall.functions.times import epoch_seconds_text
from emberwall.operators import appliances as ap
from emberwall.operators import lookups
from emberwall.operators.panos import layout_field, layout_map, panos_events, panos_records
from emberwall.sources import sinks
from emberwall.sources.tables import read_table
from emberwall.plans.sql_text import (APPLIANCE_BODIES, PANOS_CELLS, field, is_valid_ip, kv_lists, plain_field,
                                      semicolon_lists)


def _appliance(spark: SparkSession, table_dir: str, *listeners: str) -> DataFrame:
    df = read_table(spark, table_dir, "appliance_log")
    if listeners:
        df = df.where(F.col("listener").isin(*listeners))
    return ap.appliance_fields(df)


def _g(k: str):
    return get(F.col("fields"), k)


def _ip(c):
    return ipf.valid_ip_or_null(c)


def panos_layouts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Named positional fields of each PAN-OS record by its log type's layout."""
    rec = panos_records(read_table(spark, table_dir, "panos_log"))
    return rec.select("raw", "log_type", "field_count", layout_map().alias("fields"))


def panos_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed PAN-OS events, stored partitioned by dataset and event date."""
    ev = panos_events(read_table(spark, table_dir, "panos_log"))
    ev = lookups.add_protocol_number(ev, read_table(spark, table_dir, "ip_protocols"), "transport")
    ts = F.try_to_timestamp(F.concat(F.col("time_generated"), F.lit(" +0000")), F.lit("yyyy/MM/dd HH:mm:ss Z"))
    ev = ev.withColumn("event_time", ts).withColumn("observer_vendor", F.lit("Palo Alto"))
    cols = ["raw", "received_at", "log_type", "dataset", "source_ip", "destination_ip", "source_port",
            "destination_port", "transport", "action", "session_id", "network_bytes"]
    stored = sinks.write_events(spark, ev.select(*cols, "iana_number", "event_time", "observer_vendor"), "panos")
    return stored.select(*cols)


# Threat subtypes whose object is a file; that of subtype url is a URL.
FILE_THREATS = ["file", "virus", "wildfire-virus", "wildfire"]


def panos_threats(spark: SparkSession, table_dir: str) -> DataFrame:
    """PAN-OS threat logs with the file or URL involved, the threat, its category and severity."""
    rec = panos_records(read_table(spark, table_dir, "panos_log")).where(F.col("log_type") == "THREAT")
    subtype, thing = layout_field("subtype"), layout_field("misc")
    return rec.select("raw", "received_at", subtype.alias("subtype"), layout_field("src").alias("source_ip"), layout_field("dst").alias("destination_ip"),
                      layout_field("action").alias("action"), F.when(subtype.isin(FILE_THREATS), thing).alias("file_name"),
                      F.when(subtype == "url", thing).alias("url"), layout_field("threatid").alias("threat"),
                      layout_field("category").alias("category"), layout_field("severity").alias("severity"))


def cef_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """CEF header fields and extension map of Cortex alerts."""
    df = read_table(spark, table_dir, "appliance_log").where(F.col("listener") == "cortex")
    p = ap.cef_parts(F.col("raw"))
    names = ["cef_version", "device_vendor", "device_product", "device_version", "signature_id", "name",
             "severity", "extension"]
    return df.select("raw", *[p[n].alias(n) for n in names])


def json_body(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validity and top-level field map of FortiWeb JSON bodies."""
    df = _appliance(spark, table_dir, "fortiweb")
    return df.select("raw", F.col("fields").isNotNull().alias("valid"), "fields")


def kv_dialects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Field maps of the comma (FortiADC) and semicolon (FortiEDR) dialects."""
    return _appliance(spark, table_dir, "fortiadc", "fortiedr").select("listener", "raw", "fields")


def clean_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """FortiEDR maps with spaces removed from keys and empty or 'N/A' entries dropped."""
    from emberwall.functions.kv import entries_to_map, semicolon_kv_entries

    df = _appliance(spark, table_dir, "fortiedr")
    df = df.select("*", semicolon_kv_entries(F.col("body")).alias("__e"))
    keys = F.col("__e").getField("k")
    n = F.size("__e")
    # last occurrence of each key, in message order
    last = F.filter(F.col("__e"), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, n), e.getField("k")))

    def bad(e):
        return (e.getField("v") == "") | (e.getField("v") == "N/A")

    kept = F.filter(last, lambda e: ~bad(e))
    renamed = F.transform(kept, lambda e: F.struct(F.regexp_replace(e.getField("k"), r"\s", "").alias("k"),
                                                   e.getField("v").alias("v")))
    return df.select("raw", entries_to_map(renamed).alias("cleaned"),
                     F.size(F.filter(last, bad)).cast("int").alias("removed"))


def edr_audit_patterns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event id, action and names extracted from FortiEDR audit descriptions."""
    df = _appliance(spark, table_dir, "fortiedr").where(_g("Message Type") == "Audit")
    p = ap.edr_audit_patterns(_g("Description"))
    cols = ["event_id", "action", "classification", "device_state", "application", "component", "group"]
    return df.select("raw", *[p[c].alias(c) for c in cols])


def first_ip_in_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """First valid address in EDR 'Source IP', mail client_ip and endpoint msg text."""
    df = _appliance(spark, table_dir, "fortiedr", "fortimail", "forticlient")
    lst = F.col("listener")
    text = (F.when(lst == "fortiedr", _g("Source IP")).when(lst == "fortimail", _g("client_ip"))
            .otherwise(_g("msg")))
    df = df.select("listener", "raw", text.alias("field_text"))
    return df.select("listener", "raw", "field_text", ipf.first_ip_in_text(F.col("field_text")).alias("ip"))


def cortex_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cortex XDR alerts as events with host, user, file, tactic, action and label-named fields."""
    df = read_table(spark, table_dir, "appliance_log").where(F.col("listener") == "cortex")
    p = ap.cef_parts(F.col("raw"))
    df = df.select("*", p["extension"].alias("fields"), p["severity"].alias("severity"))
    out = df.select(
        "raw", "received_at",
        _g("src").alias("source_ip"), to_long(_g("spt")).alias("source_port"), _g("shost").alias("host_name"),
        _g("suser").alias("user_name"), _g("filePath").alias("file_path"), _g("fileHash").alias("file_sha256"),
        _g("mitreTactic").alias("tactic"), _g("act").alias("action"), "severity",
        ap.cef_custom_labels(F.col("fields")).alias("custom"),
        F.lit("cortex").alias("dataset"), F.lit("Palo Alto").alias("observer_vendor"),
    )
    stored = sinks.write_events(spark, out, "cortex", date_col="received_at")
    return stored.select("raw", "source_ip", "source_port", "host_name", "user_name", "file_path", "file_sha256",
                         "tactic", "action", "severity", "custom")


def fortiedr_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """FortiEDR security and audit messages as events."""
    df = _appliance(spark, table_dir, "fortiedr")
    mt = _g("Message Type")
    desc = _g("Description")
    audit = mt == "Audit"
    out = df.select(
        "raw", "received_at", mt.alias("message_type"),
        ap.appliance_dataset(F.col("fields"), F.col("listener")).alias("dataset"),
        _g("Device Name").alias("device_name"), _g("Process Path").alias("process_path"),
        ap.edr_rules(F.col("fields")).alias("rules"),
        ipf.first_ip_in_text(F.when(_g("Source IP") != "N/A", _g("Source IP"))).alias("source_ip"),
        F.when(audit, to_long(F.regexp_extract(desc, r"Event (\d+)", 1))).alias("event_id"),
        F.when(audit, F.nullif(F.regexp_extract(desc, r"\bwas (\S+)", 1), F.lit(""))).alias("audit_action"),
    )
    stored = sinks.write_events(spark, out, "fortiedr", date_col="received_at")
    return stored.select("raw", "message_type", "dataset", "device_name", "process_path", "rules", "source_ip",
                         "event_id", "audit_action")


_MAIL_MSG_ITEM = r"(?:[^,\[\(]++|\[[^\]]*\]|\([^\)]*\))++"


def fortimail_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """FortiMail logs as email events."""
    df = _appliance(spark, table_dir, "fortimail")
    items = F.regexp_extract_all(F.coalesce(_g("msg"), F.lit("")), F.lit(_MAIL_MSG_ITEM), 0)
    stat = F.filter(items, lambda x: F.regexp_like(x, F.lit(r"^\s*stat=.*")))
    relay = F.when(F.size(stat) > 0, F.regexp_replace(F.element_at(stat, -1), r"^\s*stat=|\s+$", ""))
    out = df.select(
        "raw", "received_at",
        ap.appliance_dataset(F.col("fields"), F.col("listener")).alias("dataset"),
        _g("hfrom").alias("email_from"), _g("from").alias("email_sender"), _g("to").alias("email_to"),
        _g("subject").alias("subject"), _g("direction").alias("direction"),
        ipf.first_ip_in_text(_g("client_ip")).alias("source_ip"),
        ipf.first_ip_in_text(_g("dst_ip")).alias("destination_ip"),
        split_list(_g("disposition"), ";").alias("disposition"), relay.alias("relay_status"),
    )
    stored = sinks.write_events(spark, out, "fortimail", date_col="received_at")
    return stored.select("raw", "dataset", "email_from", "email_sender", "email_to", "subject", "direction",
                         "source_ip", "destination_ip", "disposition", "relay_status")


def _waf_events(df: DataFrame, spark: SparkSession, table_dir: str, src_keys: list[str]) -> DataFrame:
    df = lookups.add_waf_description(df, read_table(spark, table_dir, "waf_signatures"), "__log_id", "__desc")
    url = _g("http_url")
    return df.select(
        "*",
        ap.appliance_dataset(F.col("fields"), F.col("listener")).alias("dataset"),
        _g("type").alias("log_type"),
        _ip(F.coalesce(*[_g(k) for k in src_keys])).alias("source_ip"),
        to_long(_g("src_port")).alias("source_port"),
        _ip(_g("dst")).alias("destination_ip"),
        to_long(_g("dst_port")).alias("destination_port"),
        F.upper(_g("http_method")).alias("http_method"),
        _g("http_host").alias("http_host"),
        F.when(url.isNotNull(), F.substring_index(url, "?", 1)).alias("url_path"),
        to_long(_g("http_retcode")).alias("http_status"),
        F.when(_g("type") == "attack", F.col("__desc")).alias("attack_name"),
    )


def fortiweb_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """FortiWeb JSON WAF logs as HTTP events with attack names."""
    df = _appliance(spark, table_dir, "fortiweb").select("*", _g("log_id").alias("__log_id"))
    out = _waf_events(df, spark, table_dir, ["src"]).select(
        "*", to_long(_g("http_request_bytes")).alias("request_bytes"),
        to_long(_g("http_response_bytes")).alias("response_bytes"))
    cols = ["raw", "dataset", "log_type", "source_ip", "source_port", "destination_ip", "destination_port",
            "http_method", "http_host", "url_path", "http_status", "request_bytes", "response_bytes", "attack_name"]
    stored = sinks.write_events(spark, out.select(*cols, "received_at"), "fortiweb", date_col="received_at")
    return stored.select(*cols)


def fortiappsec_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cloud WAF key-value logs as the same HTTP events."""
    df = _appliance(spark, table_dir, "fortiappsec").select("*", _g("log_id").alias("__log_id"))
    out = _waf_events(df, spark, table_dir, ["src_ip", "src"]).select("*", _g("cat").alias("category"))
    cols = ["raw", "dataset", "log_type", "source_ip", "source_port", "destination_ip", "destination_port",
            "http_method", "http_host", "url_path", "http_status", "category", "attack_name"]
    stored = sinks.write_events(spark, out.select(*cols, "received_at"), "fortiappsec", date_col="received_at")
    return stored.select(*cols)


def waf_attack_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Attack-name description of WAF attack logs (NULL on a miss)."""
    df = _appliance(spark, table_dir, "fortiweb", "fortiappsec").where(_g("type") == "attack")
    df = df.select("*", _g("log_id").alias("log_id"))
    df = lookups.add_waf_description(df, read_table(spark, table_dir, "waf_signatures"), "log_id")
    return df.select("raw", "log_id", "description")


def forticlient_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Endpoint-agent logs as events with host, user, process, flow and vulnerability fields."""
    df = _appliance(spark, table_dir, "forticlient")
    v4_in_msg = F.regexp_extract(F.coalesce(_g("msg"), F.lit("")), ipf.IPV4_IN_TEXT, 0)
    out = df.select(
        "raw", "received_at",
        epoch_seconds_text(_g("timestamp")).alias("event_time"),
        _g("hostname").alias("host_name"), _g("deviceip").alias("host_ip"), _g("user").alias("user_name"),
        F.coalesce(_g("processname"), _g("srcname")).alias("process_name"),
        _g("srcip").alias("source_ip"), _ip(_g("dstip")).alias("destination_ip"),
        _g("remotename").alias("remote_name"), to_long(_g("vulnid")).alias("vulnerability_id"),
        _g("vulnseverity").alias("vulnerability_severity"),
        F.when(v4_in_msg != "", v4_in_msg).alias("msg_ip"),
        F.lit("fortinet.forticlient").alias("dataset"),
    )
    stored = sinks.write_events(spark, out, "forticlient")
    return stored.select("raw", "event_time", "host_name", "host_ip", "user_name", "process_name", "source_ip",
                         "destination_ip", "remote_name", "vulnerability_id", "vulnerability_severity", "msg_ip")


def fortiadc_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load-balancer logs as flow and DNS events."""
    df = _appliance(spark, table_dir, "fortiadc")
    t = F.concat(_g("date"), F.lit("T"), _g("time"), F.lit("Z"))
    out = df.select(
        "raw", "received_at",
        F.when(_g("date").rlike(r"^\d{4}-\d{2}-\d{2}$") & _g("time").rlike(r"^\d{2}:\d{2}:\d{2}$"),
               t.try_cast("timestamp")).alias("event_time"),
        ap.appliance_dataset(F.col("fields"), F.col("listener")).alias("dataset"),
        _g("src").alias("source_ip"), to_long(_g("src_port")).alias("source_port"),
        _g("dst").alias("destination_ip"), to_long(_g("dst_port")).alias("destination_port"),
        to_long(_g("proto")).alias("iana_number"), _g("policy").alias("policy"), _g("fqdn").alias("fqdn"),
        _g("resip").alias("resolved_ip"),
    )
    stored = sinks.write_events(spark, out, "fortiadc")
    return stored.select("raw", "event_time", "dataset", "source_ip", "source_port", "destination_ip",
                         "destination_port", "iana_number", "policy", "fqdn", "resolved_ip")


def fortisandbox_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sandbox scan logs as file-verdict events."""
    df = _appliance(spark, table_dir, "fortisandbox")
    out = df.select(
        "raw", "received_at",
        _g("fname").alias("file_name"), _g("md5").alias("file_md5"), _g("sha1").alias("file_sha1"),
        _g("sha256").alias("file_sha256"), to_long(_g("sizebin")).alias("file_size"),
        epoch_seconds_text(_g("scanstart")).alias("scan_start"), epoch_seconds_text(_g("scanend")).alias("scan_end"),
        _g("rating").alias("verdict"),
        F.coalesce(_g("srcip"), _g("cip")).alias("source_ip"),
        F.coalesce(_g("dstip"), _g("sip")).alias("destination_ip"),
        F.lit("fortinet.fortisandbox").alias("dataset"),
    )
    stored = sinks.write_events(spark, out, "fortisandbox", date_col="received_at")
    return stored.select("raw", "file_name", "file_md5", "file_sha1", "file_sha256", "file_size", "scan_start",
                         "scan_end", "verdict", "source_ip", "destination_ip")


def waf_attack_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """WAF attacks per attack name, target host and attacking address across both WAF products."""
    df = _appliance(spark, table_dir, "fortiweb", "fortiappsec").where(_g("type") == "attack")
    df = df.select("*", _g("log_id").alias("log_id"), _g("http_host").alias("http_host"),
                   F.when(F.col("listener") == "fortiweb", _g("src")).otherwise(_g("src_ip")).alias("source_ip"),
                   ((_g("action") == "Alert_Deny") | (to_long(_g("http_retcode")) == 403)).alias("blk"))
    df = lookups.add_waf_description(df, read_table(spark, table_dir, "waf_signatures"), "log_id", "attack_name")
    return df.groupBy("attack_name", "http_host", "source_ip").agg(
        F.count("*").alias("attacks"), F.count_if(F.coalesce(F.col("blk"), F.lit(False))).alias("blocked"))


def mail_dispositions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mail counts per direction and disposition item, with distinct senders."""
    df = _appliance(spark, table_dir, "fortimail")
    items = F.array_distinct(split_list(_g("disposition"), ";"))
    ex = df.select(_g("direction").alias("direction"), F.lower(_g("hfrom")).alias("sender"),
                   F.explode(items).alias("disposition_item"))
    return ex.groupBy("direction", "disposition_item").agg(F.count("*").alias("messages"),
                                                           F.countDistinct("sender").alias("senders"))


def edr_detections(spark: SparkSession, table_dir: str) -> DataFrame:
    """EDR security events per device, classification and severity."""
    df = _appliance(spark, table_dir, "fortiedr").where(_g("Message Type") == "Security Event")
    df = df.select(_g("Device Name").alias("device_name"), _g("Classification").alias("classification"),
                   _g("Severity").alias("severity"), _g("Process Name").alias("process"),
                   ap.edr_rules(F.col("fields")).alias("rules"))
    keys = ["device_name", "classification", "severity"]
    base = df.groupBy(*keys).agg(F.count("*").alias("events"), F.countDistinct("process").alias("processes"))
    rules = (df.select(*keys, F.explode("rules").alias("rule")).groupBy(*keys)
             .agg(F.countDistinct("rule").alias("rules")))
    cond = [base[k].eqNullSafe(rules[k]) for k in keys]
    joined = base.join(rules, cond, "left")
    return joined.select(*[base[k] for k in keys], "events", "processes",
                         F.coalesce(rules["rules"], F.lit(0)).cast("long").alias("rules"))


# DuckDB statements over the raw tables (views named like the tables) that restate
# results of the jobs above; tests compare each job with its statement.
_WAF_ROWS = f"""{APPLIANCE_BODIES},
  web AS (
    SELECT raw, listener, body, {kv_lists("body")} FROM app WHERE listener IN ('fortiweb', 'fortiappsec')),
  waf AS (
    SELECT raw,
      CASE WHEN listener = 'fortiweb' THEN json_extract_string(body, '$.type') ELSE {field("type")} END AS type,
      CASE WHEN listener = 'fortiweb' THEN json_extract_string(body, '$.log_id') ELSE {field("log_id")} END AS log_id,
      CASE WHEN listener = 'fortiweb' THEN json_extract_string(body, '$.http_host') ELSE {field("http_host")} END
        AS http_host,
      CASE WHEN listener = 'fortiweb' THEN json_extract_string(body, '$.src') ELSE {field("src_ip")} END AS source_ip,
      CASE WHEN listener = 'fortiweb' THEN json_extract_string(body, '$.action') ELSE {field("action")} END AS action,
      CASE WHEN listener = 'fortiweb' THEN json_extract_string(body, '$.http_retcode')
           ELSE {field("http_retcode")} END AS retcode
    FROM web
    WHERE listener = 'fortiappsec' OR (regexp_matches(body, '^\\s*\\{{.*\\}}\\s*$') AND json_valid(body))),
  named AS (SELECT w.*, s.description FROM waf w LEFT JOIN waf_signatures s ON s.log_id = w.log_id
            WHERE w.type = 'attack')"""

WAF_ATTACK_NAMES_SQL = f"""
WITH {_WAF_ROWS}
SELECT raw, log_id, description FROM named
"""

WAF_ATTACK_SUMMARY_SQL = f"""
WITH {_WAF_ROWS}
SELECT description AS attack_name, http_host, source_ip, count(*) AS attacks,
  count(*) FILTER (WHERE action = 'Alert_Deny' OR TRY_CAST(retcode AS BIGINT) = 403) AS blocked
FROM named GROUP BY ALL
"""

MAIL_DISPOSITIONS_SQL = f"""
WITH {APPLIANCE_BODIES},
  mail AS (SELECT raw, {kv_lists("body")} FROM app WHERE listener = 'fortimail'),
  m AS (SELECT raw, {field("direction")} AS direction, lower({field("hfrom")}) AS sender,
          list_distinct(list_filter(list_transform(string_split({field("disposition")}, ';'), lambda x: trim(x)),
                                    lambda x: x <> '')) AS items
        FROM mail),
  e AS (SELECT direction, sender, unnest(items) AS disposition_item FROM m)
SELECT direction, disposition_item, count(*) AS messages, count(DISTINCT sender) AS senders FROM e GROUP BY ALL
"""

EDR_DETECTIONS_SQL = f"""
WITH {APPLIANCE_BODIES},
  edr AS (SELECT raw, {semicolon_lists("edr_body")} FROM app WHERE listener = 'fortiedr'),
  d AS (SELECT raw, {plain_field("Device Name")} AS device_name, {plain_field("Classification")} AS classification,
          {plain_field("Severity")} AS severity, {plain_field("Process Name")} AS process,
          list_filter(list_transform(string_split({plain_field("Rules List")}, ','), lambda x: trim(x)), lambda x: x <> '')
            AS rules
        FROM edr WHERE {plain_field("Message Type")} = 'Security Event'),
  base AS (SELECT device_name, classification, severity, count(*) AS events, count(DISTINCT process) AS processes
           FROM d GROUP BY ALL),
  r AS (SELECT device_name, classification, severity, count(DISTINCT rule) AS rules
        FROM (SELECT device_name, classification, severity, unnest(rules) AS rule FROM d) GROUP BY ALL)
SELECT b.device_name, b.classification, b.severity, b.events, b.processes, CAST(coalesce(r.rules, 0) AS BIGINT) AS rules
FROM base b LEFT JOIN r ON b.device_name IS NOT DISTINCT FROM r.device_name
  AND b.classification IS NOT DISTINCT FROM r.classification AND b.severity IS NOT DISTINCT FROM r.severity
"""


def _layout_value_sql(name: str) -> str:
    """SQL CASE over the log type picking a named PAN-OS field from the shifted cell list c."""
    from emberwall.operators.panos import LAYOUTS

    arms = [f"WHEN '{t}' THEN c[{layout.index(name) + 1}]" for t, layout in LAYOUTS.items() if name in layout]
    return f"nullif(CASE log_type {' '.join(arms)} END, '')"


def _int_sql(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END)"


PANOS_INGEST_SQL = f"""
WITH cells AS (
    SELECT raw, received_at,
      list_transform(regexp_extract_all(
          regexp_replace(raw, '^<[0-9]{{1,3}}>[A-Z][a-z]{{2}} {{1,2}}[0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \\S+ ', ''),
          '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) > 1
                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM panos_log),
  shifted AS (SELECT raw, received_at, CASE WHEN f[1] = '1' THEN f[2:] ELSE f END AS c FROM cells),
  typed AS (SELECT raw, received_at, c, c[3] AS log_type FROM shifted)
SELECT raw, received_at, log_type,
  CASE WHEN log_type IS NOT NULL AND log_type <> '' THEN 'panos.' || lower(log_type) ELSE '_unmatched' END AS dataset,
  {_layout_value_sql('src')} AS source_ip, {_layout_value_sql('dst')} AS destination_ip,
  {_int_sql(_layout_value_sql('sport'))} AS source_port, {_int_sql(_layout_value_sql('dport'))} AS destination_port,
  lower({_layout_value_sql('proto')}) AS transport, {_layout_value_sql('action')} AS action,
  {_int_sql(_layout_value_sql('sessionid'))} AS session_id, {_int_sql(_layout_value_sql('bytes'))} AS network_bytes
FROM typed
"""


def _layout_map_sql() -> str:
    """SQL CASE over the log type building the map of named, non-empty cells of that layout."""
    from emberwall.operators.panos import LAYOUTS, named_layout

    arms = []
    for t, layout in LAYOUTS.items():
        entries = ", ".join(f"{{'k': '{n}', 'v': c[{i + 1}]}}" for i, n in named_layout(layout))
        arms.append(f"WHEN '{t}' THEN map_from_entries(list_filter([{entries}], lambda e: e.v IS NOT NULL AND e.v <> ''))")
    return f"CASE c[3] {' '.join(arms)} ELSE MAP {{}} END"


PANOS_LAYOUTS_SQL = f"""
WITH {PANOS_CELLS}
SELECT raw, c[3] AS log_type, CAST(len(c) AS INTEGER) AS field_count, {_layout_map_sql()} AS fields FROM shifted
"""


# CEF records: seven header cells ('\|' is a literal bar) and the extension split before each ' key='.
_CEF_ROWS = r"""
  cef0 AS (
    SELECT raw, received_at, CASE WHEN strpos(raw, 'CEF:') > 0 THEN substr(raw, strpos(raw, 'CEF:')) END AS rec
    FROM appliance_log WHERE listener = 'cortex'),
  cef1 AS (
    SELECT raw, received_at, rec, regexp_extract(rec, '^CEF:(?:(?:[^|\\]|\\.)*\|){7}', 0) AS hdr FROM cef0),
  cef2 AS (
    SELECT raw, received_at, nullif(hdr, '') AS hdr,
      list_transform(regexp_extract_all(substr(hdr, 5), '((?:[^|\\]|\\.)*)\|', 1),
                     lambda x: regexp_replace(x, '\\([\\=|])', '\1', 'g')) AS h,
      CASE WHEN hdr <> '' THEN substr(rec, length(hdr) + 1) END AS ext FROM cef1),
  cef3 AS (
    SELECT raw, received_at, hdr, h,
      list_filter(string_split(regexp_replace(coalesce(ext, ''), '\s+([A-Za-z0-9]+)=', chr(1) || '\1=', 'g'), chr(1)),
                  lambda x: regexp_matches(x, '^[A-Za-z0-9]+=')) AS items FROM cef2),
  cef AS (
    SELECT raw, received_at, hdr, h,
      list_transform(items, lambda x: split_part(x, '=', 1)) AS ks,
      list_transform(items, lambda x: regexp_replace(rtrim(substr(x, strpos(x, '=') + 1)), '\\([\\=|])', '\1', 'g'))
        AS vs FROM cef3)"""

_LAST = "list_filter({v}, lambda y, i: i = len(ks) - list_position(list_reverse(ks), ks[i]) + 1)"

CEF_FIELDS_SQL = f"""
WITH {_CEF_ROWS}
SELECT raw, h[1] AS cef_version, h[2] AS device_vendor, h[3] AS device_product, h[4] AS device_version,
  h[5] AS signature_id, h[6] AS name, h[7] AS severity,
  CASE WHEN hdr IS NULL THEN MAP {{}} ELSE
    map(list_filter(ks, lambda k, i: i = len(ks) - list_position(list_reverse(ks), k) + 1), {_LAST.format(v='vs')}) END
    AS extension
FROM cef
"""


def _cef_value(key: str) -> str:
    return f"list_reverse(vs)[list_position(list_reverse(ks), '{key}')]"


def _pascal_sql(text: str) -> str:
    words = f"string_split(trim(regexp_replace(lower({text}), '[^a-z0-9]+', ' ', 'g')), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(left(w, 1)) || substr(w, 2)), '')"


def _custom_entries_sql() -> str:
    items = [(f"cs{i}", f"cs{i}Label") for i in range(1, 7)] + [(f"fs{i}", f"fs{i}Label") for i in range(1, 3)]
    parts = []
    for val, lab in items:
        key = f"coalesce({_pascal_sql(_cef_value(lab))}, '{lab}')"
        parts.append(f"CASE WHEN {_cef_value(val)} IS NOT NULL THEN {{'k': {key}, 'v': {_cef_value(val)}}} END")
    return f"list_filter([{', '.join(parts)}], lambda e: e IS NOT NULL)"


CORTEX_INGEST_SQL = f"""
WITH {_CEF_ROWS},
  c AS (SELECT raw, h, ks, vs, {_custom_entries_sql()} AS ent FROM cef)
SELECT raw, {_cef_value('src')} AS source_ip,
  CASE WHEN regexp_full_match({_cef_value('spt')}, '[+-]?[0-9]+') THEN TRY_CAST({_cef_value('spt')} AS BIGINT) END
    AS source_port,
  {_cef_value('shost')} AS host_name, {_cef_value('suser')} AS user_name, {_cef_value('filePath')} AS file_path,
  {_cef_value('fileHash')} AS file_sha256, {_cef_value('mitreTactic')} AS tactic, {_cef_value('act')} AS action,
  h[7] AS severity,
  map(list_transform(list_filter(ent, lambda e, i: i = len(ent) - list_position(list_reverse(list_transform(ent, lambda x: x.k)), e.k) + 1), lambda e: e.k),
      list_transform(list_filter(ent, lambda e, i: i = len(ent) - list_position(list_reverse(list_transform(ent, lambda x: x.k)), e.k) + 1), lambda e: e.v))
    AS custom
FROM c
"""


def _int_text(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END)"


def _epoch_text(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,12}}') THEN make_timestamp(CAST({text} AS BIGINT) * 1000000) END)"


def _valid_or_null(text: str) -> str:
    return f"(CASE WHEN {is_valid_ip(text)} THEN {text} END)"


_OCT = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_V4_IN_TEXT = rf"(?:^|[^0-9.])({_OCT}\.{_OCT}\.{_OCT}\.{_OCT})(?:$|[^0-9.]|\.$|\.[^0-9])"

FORTICLIENT_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {kv_lists('body')} FROM app WHERE listener = 'forticlient')
SELECT raw, {_epoch_text(field('timestamp'))} AS event_time, {field('hostname')} AS host_name,
  {field('deviceip')} AS host_ip, {field('user')} AS user_name,
  coalesce({field('processname')}, {field('srcname')}) AS process_name, {field('srcip')} AS source_ip,
  {_valid_or_null(field('dstip'))} AS destination_ip, {field('remotename')} AS remote_name,
  {_int_text(field('vulnid'))} AS vulnerability_id, {field('vulnseverity')} AS vulnerability_severity,
  nullif(regexp_extract(coalesce({field('msg')}, ''), '{_V4_IN_TEXT}', 1), '') AS msg_ip
FROM k
"""

_ADC_LISTS = """list_transform(list_filter(regexp_extract_all(body, '(?:[^,"]|"[^"]*"?)+', 0),
                                           lambda x: contains(x, '=')), lambda x: split_part(x, '=', 1)) AS ks,
           list_transform(list_filter(regexp_extract_all(body, '(?:[^,"]|"[^"]*"?)+', 0),
                                      lambda x: contains(x, '=')),
                          lambda x: replace(substr(x, strpos(x, '=') + 1), '"', '')) AS vs"""

FORTIADC_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {_ADC_LISTS} FROM app WHERE listener = 'fortiadc')
SELECT raw,
  CASE WHEN regexp_full_match({plain_field('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND regexp_full_match({plain_field('time')}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN TRY_CAST({plain_field('date')} || ' ' || {plain_field('time')} AS TIMESTAMP) END AS event_time,
  CASE WHEN {plain_field('type')} IS NOT NULL AND {plain_field('subtype')} IS NOT NULL
       THEN 'fortinet.fortiadc.' || {plain_field('type')} || '.' || {plain_field('subtype')} ELSE '_unmatched' END
    AS dataset,
  {plain_field('src')} AS source_ip, {_int_text(plain_field('src_port'))} AS source_port,
  {plain_field('dst')} AS destination_ip, {_int_text(plain_field('dst_port'))} AS destination_port,
  {_int_text(plain_field('proto'))} AS iana_number, {plain_field('policy')} AS policy, {plain_field('fqdn')} AS fqdn,
  {plain_field('resip')} AS resolved_ip
FROM k
"""

FORTISANDBOX_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {kv_lists('body')} FROM app WHERE listener = 'fortisandbox')
SELECT raw, {field('fname')} AS file_name, {field('md5')} AS file_md5, {field('sha1')} AS file_sha1,
  {field('sha256')} AS file_sha256, {_int_text(field('sizebin'))} AS file_size,
  {_epoch_text(field('scanstart'))} AS scan_start, {_epoch_text(field('scanend'))} AS scan_end,
  {field('rating')} AS verdict, coalesce({field('srcip')}, {field('cip')}) AS source_ip,
  coalesce({field('dstip')}, {field('sip')}) AS destination_ip
FROM k
"""

FORTIAPPSEC_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {kv_lists('body')} FROM app WHERE listener = 'fortiappsec'),
  w AS (SELECT raw, {field('type')} AS type, {field('log_id')} AS log_id,
          coalesce({field('src_ip')}, {field('src')}) AS src, {field('dst')} AS dst,
          {field('src_port')} AS sp, {field('dst_port')} AS dp, {field('http_method')} AS m,
          {field('http_host')} AS http_host, {field('http_url')} AS url, {field('http_retcode')} AS rc,
          {field('cat')} AS category FROM k)
SELECT raw, CASE WHEN type IS NOT NULL THEN 'fortinet.fortiappsec.' || type ELSE '_unmatched' END AS dataset,
  type AS log_type, {_valid_or_null('src')} AS source_ip, {_int_text('sp')} AS source_port,
  {_valid_or_null('dst')} AS destination_ip, {_int_text('dp')} AS destination_port, upper(m) AS http_method,
  http_host, split_part(url, '?', 1) AS url_path, {_int_text('rc')} AS http_status, category,
  CASE WHEN type = 'attack' THEN s.description END AS attack_name
FROM w LEFT JOIN waf_signatures s ON s.log_id = w.log_id
"""

FORTIWEB_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  j AS (SELECT raw, CASE WHEN regexp_matches(body, '^\\s*\\{{.*\\}}\\s*$') AND json_valid(body) THEN body END AS b
        FROM app WHERE listener = 'fortiweb'),
  w AS (SELECT raw, json_extract_string(b, '$.type') AS type, json_extract_string(b, '$.log_id') AS log_id,
          json_extract_string(b, '$.src') AS src, json_extract_string(b, '$.dst') AS dst,
          json_extract_string(b, '$.src_port') AS sp, json_extract_string(b, '$.dst_port') AS dp,
          json_extract_string(b, '$.http_method') AS m, json_extract_string(b, '$.http_host') AS http_host,
          json_extract_string(b, '$.http_url') AS url, json_extract_string(b, '$.http_retcode') AS rc,
          json_extract_string(b, '$.http_request_bytes') AS rq, json_extract_string(b, '$.http_response_bytes') AS rs
        FROM j)
SELECT raw, CASE WHEN type IS NOT NULL THEN 'fortinet.fortiweb.' || type ELSE '_unmatched' END AS dataset,
  type AS log_type, {_valid_or_null('src')} AS source_ip, {_int_text('sp')} AS source_port,
  {_valid_or_null('dst')} AS destination_ip, {_int_text('dp')} AS destination_port, upper(m) AS http_method,
  http_host, split_part(url, '?', 1) AS url_path, {_int_text('rc')} AS http_status, {_int_text('rq')} AS request_bytes,
  {_int_text('rs')} AS response_bytes, CASE WHEN type = 'attack' THEN s.description END AS attack_name
FROM w LEFT JOIN waf_signatures s ON s.log_id = w.log_id
"""

FORTIMAIL_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {kv_lists('body')} FROM app WHERE listener = 'fortimail'),
  m AS (SELECT raw, ks, vs, {field('msg')} AS msg, {field('type')} AS type, {field('disposition')} AS disp FROM k),
  st AS (SELECT *, list_filter(regexp_extract_all(coalesce(msg, ''), '(?:[^,\\[\\(]|\\[[^\\]]*\\]|\\([^\\)]*\\))+', 0),
                               lambda x: regexp_matches(x, '^\\s*stat=')) AS stats FROM m)
SELECT raw, CASE WHEN type IS NOT NULL THEN 'fortinet.fortimail.' || type ELSE '_unmatched' END AS dataset,
  {field('hfrom')} AS email_from, {field('from')} AS email_sender, {field('to')} AS email_to,
  {field('subject')} AS subject, {field('direction')} AS direction,
  nullif(regexp_extract(coalesce({field('client_ip')}, ''), '{_V4_IN_TEXT}', 1), '') AS source_ip,
  nullif(regexp_extract(coalesce({field('dst_ip')}, ''), '{_V4_IN_TEXT}', 1), '') AS destination_ip,
  list_filter(list_transform(string_split(disp, ';'), lambda x: trim(x)), lambda x: x <> '') AS disposition,
  CASE WHEN len(stats) > 0 THEN regexp_replace(stats[-1], '^\\s*stat=|\\s+$', '', 'g') END AS relay_status
FROM st
"""

FORTIEDR_INGEST_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {semicolon_lists('edr_body')} FROM app WHERE listener = 'fortiedr'),
  e AS (SELECT raw, {plain_field('Message Type')} AS mt, {plain_field('Description')} AS d,
          {plain_field('Source IP')} AS sip, {plain_field('Device Name')} AS device_name,
          {plain_field('Process Path')} AS process_path, {plain_field('Rules List')} AS rl FROM k)
SELECT raw, mt AS message_type,
  CASE WHEN mt IS NOT NULL AND mt <> '' THEN 'fortinet.fortiedr.' || replace(lower(mt), ' ', '_') ELSE '_unmatched' END
    AS dataset,
  device_name, process_path,
  list_filter(list_transform(string_split(rl, ','), lambda x: trim(x)), lambda x: x <> '') AS rules,
  CASE WHEN sip <> 'N/A' THEN nullif(regexp_extract(sip, '{_V4_IN_TEXT}', 1), '') END AS source_ip,
  CASE WHEN mt = 'Audit' THEN TRY_CAST(nullif(regexp_extract(d, 'Event ([0-9]+)', 1), '') AS BIGINT) END AS event_id,
  CASE WHEN mt = 'Audit' THEN nullif(regexp_extract(d, '\\bwas (\\S+)', 1), '') END AS audit_action
FROM e
"""


def _last_map(ks: str, vs: str) -> str:
    """SQL map of aligned key / value lists in which a repeated key keeps its last value."""
    keep = f"lambda x, i: i = len({ks}) - list_position(list_reverse({ks}), {ks}[i]) + 1"
    return f"map(list_filter({ks}, {keep}), list_filter({vs}, {keep}))"


KV_DIALECTS_SQL = f"""
WITH {APPLIANCE_BODIES},
  adc AS (SELECT listener, raw, {_ADC_LISTS} FROM app WHERE listener = 'fortiadc'),
  edr AS (SELECT listener, raw, {semicolon_lists('edr_body')} FROM app WHERE listener = 'fortiedr')
SELECT listener, raw, {_last_map('ks', 'vs')} AS fields FROM adc
UNION ALL
SELECT listener, raw, {_last_map('ks', 'vs')} AS fields FROM edr
"""

JSON_BODY_SQL = f"""
WITH {APPLIANCE_BODIES},
  j AS (SELECT raw, coalesce(regexp_matches(body, '^\\s*\\{{.*\\}}\\s*$') AND json_valid(body), false) AS valid, body
        FROM app WHERE listener = 'fortiweb')
SELECT raw, valid,
  CASE WHEN valid THEN map_from_entries(list_transform(json_keys(body),
    lambda k: {{'k': k, 'v': json_extract_string(body, '$."' || k || '"')}})) END AS fields
FROM j
"""

CLEAN_FIELDS_SQL = f"""
WITH {APPLIANCE_BODIES},
  e AS (SELECT raw, {semicolon_lists('edr_body')} FROM app WHERE listener = 'fortiedr'),
  l AS (SELECT raw,
          list_filter(list_zip(ks, vs), lambda x, i: i = len(ks) - list_position(list_reverse(ks), ks[i]) + 1) AS last
        FROM e),
  c AS (SELECT raw, last, list_filter(last, lambda x: x[2] <> '' AND x[2] <> 'N/A') AS kept FROM l),
  r AS (SELECT raw, list_transform(kept, lambda x: regexp_replace(x[1], '\\s', '', 'g')) AS ck,
          list_transform(kept, lambda x: x[2]) AS cv, CAST(len(last) - len(kept) AS INTEGER) AS removed FROM c)
SELECT raw, {_last_map('ck', 'cv')} AS cleaned, removed FROM r
"""

EDR_AUDIT_PATTERNS_SQL = f"""
WITH {APPLIANCE_BODIES},
  k AS (SELECT raw, {semicolon_lists('edr_body')} FROM app WHERE listener = 'fortiedr'),
  a AS (SELECT raw, {plain_field('Description')} AS d FROM k WHERE {plain_field('Message Type')} = 'Audit'),
  m AS (SELECT raw, d,
          CASE WHEN regexp_matches(d, '^Event (\\d+) was (\\S+)') THEN 1
               WHEN regexp_matches(d, '^(.+?) to "?([^"]*?)"? for event (\\d+)') THEN 2
               WHEN regexp_matches(d, '^Collector \\[.*?\\] state was (\\S+) to "?([^"]*?)"?$') THEN 3
               WHEN regexp_matches(d, '^Collector \\[.*?\\] was (\\S+) and added to the system') THEN 4
               WHEN regexp_matches(d, '^Application \\[(.*?)\\] version \\[.*?\\] from vendor \\[.*?\\] was marked as (.+)$') THEN 5
               WHEN regexp_matches(d, '^Exception from event (\\d+) on .*? by \\[.*?\\] was (\\S+)') THEN 6
               WHEN regexp_matches(d, '^Exception from event (?:ID )?(\\d+) was created for Collector groups?(?:\\(s\\))? \\[(.*?)\\]') THEN 7
               WHEN regexp_matches(d, '^Collector \\[(.*?)\\] was (\\S+) from Collector group \\[.*?\\] to collector group \\[(.*?)\\]') THEN 8
               WHEN regexp_matches(d, '^Collector \\[.*?\\] was (\\S+)') THEN 9 END AS p
        FROM a)
SELECT raw,
  TRY_CAST(CASE p WHEN 1 THEN regexp_extract(d, '^Event (\\d+) was', 1)
                  WHEN 2 THEN regexp_extract(d, 'for event (\\d+)', 1)
                  WHEN 6 THEN regexp_extract(d, '^Exception from event (\\d+)', 1)
                  WHEN 7 THEN regexp_extract(d, '^Exception from event (?:ID )?(\\d+)', 1) END AS BIGINT)
    AS event_id,
  CASE p WHEN 1 THEN regexp_extract(d, '^Event \\d+ was (\\S+)', 1)
         WHEN 2 THEN regexp_extract(d, '^(.+?) to "?([^"]*?)"? for event (\\d+)', 1)
         WHEN 3 THEN regexp_extract(d, ' state was (\\S+) to', 1)
         WHEN 4 THEN regexp_extract(d, '\\] was (\\S+) and added', 1)
         WHEN 5 THEN regexp_extract(d, ' was marked as (.+)$', 1)
         WHEN 6 THEN regexp_extract(d, '\\] was (\\S+)', 1)
         WHEN 8 THEN regexp_extract(d, '^Collector \\[.*?\\] was (\\S+) from', 1)
         WHEN 9 THEN regexp_extract(d, '^Collector \\[.*?\\] was (\\S+)', 1) END AS action,
  CASE p WHEN 2 THEN regexp_extract(d, '^(.+?) to "?([^"]*?)"? for event (\\d+)', 2) END AS classification,
  CASE p WHEN 3 THEN regexp_extract(d, ' state was \\S+ to "?([^"]*?)"?$', 1) END AS device_state,
  CASE p WHEN 5 THEN regexp_extract(d, '^Application \\[(.*?)\\]', 1) END AS application,
  CASE p WHEN 8 THEN regexp_extract(d, '^Collector \\[(.*?)\\]', 1) END AS component,
  CASE p WHEN 7 THEN regexp_extract(d, 'was created for Collector groups?(?:\\(s\\))? \\[(.*?)\\]', 1)
         WHEN 8 THEN regexp_extract(d, 'to collector group \\[(.*?)\\]', 1) END AS "group"
FROM m
"""
