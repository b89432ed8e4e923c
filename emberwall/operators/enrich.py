"""Row-level enrichment of typed FortiGate events (no shuffles)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.kv import SPACE_PAIR, split_list

# UTM subtype -> event category.
UTM_CATEGORY = {
    "virus": "malware",
    "webfilter": "web",
    "waf": "web",
    "ips": "intrusion_detection",
    "ssl": "certificate",
    "dlp": "file",
    "file-filter": "file",
    "cifs": "file",
    "emailfilter": "email",
}
# UTM actions that mean the event was allowed / denied.
UTM_ALLOWED = ["pass", "detected", "passthrough", "permit", "monitored"]
UTM_DENIED = ["block", "blocked", "dropped"]


def _case_map(col: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr


def event_classes(ev: DataFrame) -> DataFrame:
    """kind, category and types[] for traffic and UTM events (other rows pass with NULLs)."""
    t, action, utm = F.col("type"), F.col("action"), F.col("utmaction")
    traffic_types = F.array_compact(F.array(
        F.lit("connection"),
        F.when((action == "deny") | (utm == "block"), F.lit("denied")).otherwise(F.lit("allowed")),
        F.when(action == "start", F.lit("start")).otherwise(F.lit("end")),
        F.when(action.isin("dns", "ip-conn"), F.lit("error")),
        F.when(F.col("app").isNotNull(), F.lit("protocol")),
    ))
    utm_types = (F.when(action.isin(*UTM_ALLOWED), F.array(F.lit("allowed")))
                 .when(action.isin(*UTM_DENIED), F.array(F.lit("denied")))
                 .otherwise(F.array().cast("array<string>")))
    return ev.select(
        "*",
        F.when(t.isin("traffic", "utm"),
               F.when(F.col("crscore").isNotNull(), F.lit("alert")).otherwise(F.lit("event"))).alias("kind"),
        F.when(t == "traffic", F.lit("network")).when(t == "utm", _case_map(F.col("subtype"), UTM_CATEGORY)).alias("category"),
        F.when(t == "traffic", traffic_types).when(t == "utm", utm_types).alias("types"),
    )


def related_entities(ev: DataFrame) -> DataFrame:
    """related_ip[] (valid addresses, first-seen order) and related_user[] (non-empty names)."""
    answers = F.coalesce(split_list(F.col("ipaddr"), ","), F.array().cast("array<string>"))
    ips = F.concat(F.array(F.col("srcip"), F.col("dstip"), F.col("transip"), F.col("tranip"), F.col("remip")), answers)
    users = F.array(F.col("user"), F.col("unauthuser"), F.col("dstuser"))
    return ev.select(
        "*",
        F.array_distinct(F.filter(ips, lambda x: x.isNotNull() & ipf.is_ip(x))).alias("related_ip"),
        F.array_distinct(F.filter(users, lambda x: x.isNotNull() & (x != ""))).alias("related_user"),
    )


ABSOLUTE_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#(.*))?$"
RELATIVE_URL = r"^(/[^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def url_parts(url: Column, hostname: Column) -> dict[str, Column]:
    """scheme, user, domain, port, path, query and fragment of a URL column."""
    absolute = url.rlike(ABSOLUTE_URL)
    relative = ~absolute & url.rlike(RELATIVE_URL)

    def part(pattern: str, idx: int, cond: Column) -> Column:
        v = F.regexp_extract(url, pattern, idx)
        return F.when(cond & (v != ""), v)

    return {
        "scheme": F.lower(part(ABSOLUTE_URL, 1, absolute)),
        "user": part(ABSOLUTE_URL, 2, absolute),
        "domain": F.when(absolute, part(ABSOLUTE_URL, 3, absolute)).otherwise(hostname),
        "port": part(ABSOLUTE_URL, 4, absolute).try_cast("int"),
        "path": F.coalesce(part(ABSOLUTE_URL, 5, absolute), part(RELATIVE_URL, 1, relative)),
        "query": F.coalesce(part(ABSOLUTE_URL, 6, absolute), part(RELATIVE_URL, 2, relative)),
        "fragment": F.coalesce(part(ABSOLUTE_URL, 7, absolute), part(RELATIVE_URL, 3, relative)),
    }


def stream_id(ev: DataFrame) -> Column:
    """'name=value' labels present, sorted by name and joined by ','; traffic adds logid."""
    labels = [("host", F.col("host")), ("logid", F.when(F.col("type") == "traffic", F.col("logid"))),
              ("subtype", F.col("subtype")), ("type", F.col("type")), ("vd", F.col("vd"))]
    return F.concat_ws(",", *[F.when(v.isNotNull(), F.concat(F.lit(k + "="), v)) for k, v in labels])


def reject_tags(ev: DataFrame) -> DataFrame:
    """tags[] of parse failures ('_envelope_failure', '_kv_failure', '_time_failure') and '_tz_defaulted'."""
    env_fail = F.col("priority").isNull()
    kv_fail = ~F.coalesce(F.col("message"), F.lit("")).rlike(SPACE_PAIR)
    time_fail = F.col("event_time").isNull()
    tags = F.array_compact(F.array(
        F.when(env_fail, F.lit("_envelope_failure")),
        F.when(kv_fail, F.lit("_kv_failure")),
        F.when(time_fail, F.lit("_time_failure")),
        F.when(F.col("tz_defaulted"), F.lit("_tz_defaulted")),
    ))
    return ev.select("*", tags.alias("tags"), (env_fail | kv_fail | time_fail).alias("rejected"))


def provenance(ev: DataFrame, tags: list[str], ingested_at: Column) -> DataFrame:
    """event_created (receive time), event_ingested (one value per run, e.g. current_timestamp()) and tags."""
    return ev.select("*", F.col("received_at").alias("event_created"),
                     ingested_at.cast("timestamp").alias("event_ingested"),
                     F.array(*[F.lit(t) for t in tags]).alias("tags"))


def classify_user_agents(agents: DataFrame, rules: DataFrame, column: str = "user_agent") -> DataFrame:
    """Add browser, os and device by rules of (priority, pattern, browser, os, device).

    A rule applies where its pattern, plain text, occurs in the agent. Each label comes
    from the applying rule of lowest priority number that has one, else it is null.
    Meant for distinct agents: all rules travel as one row to each.
    """
    labels = ["browser", "os", "device"]
    book = rules.agg(F.sort_array(F.collect_list(F.struct("priority", "pattern", *labels))).alias("__rules"))
    applying = F.filter("__rules", lambda r: F.contains(F.col(column), r["pattern"]))
    found = agents.crossJoin(F.broadcast(book)).withColumn("__rules", applying)  # a single row
    first = lambda label: F.get(F.filter(F.transform("__rules", lambda r: r[label]), lambda x: x.isNotNull()), F.lit(0))
    return found.select(*agents.columns, *[first(label).alias(label) for label in labels])
