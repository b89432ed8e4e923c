"""FortiGate syslog to typed event columns.

`parse_fortigate` is one narrow (shuffle-free) stage: the syslog envelope and
the key=value map are computed once per line in their own projection, and
`fortigate_events` derives every typed column from that map in a second
projection. Catalyst prunes whatever a caller does not select, so queries pay
only for the columns they use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.flow import add_or_null, rule_id_name, seconds_to_ns
from emberwall.functions.kv import entries_to_map, space_kv_entries, space_kv_struct, to_long
from emberwall.functions.syslog import envelope_columns, header_parts, header_text
from emberwall.functions.times import epoch_ms_prefix, local_time_to_utc, tz_defaulted

ROUTES = ["traffic", "utm", "event"]
UNMATCHED = "_unmatched"


def boundary(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns behind an optimisation boundary.

    The columns come out of a one-row generator, so predicates that use them
    stay above it: an expensive parse is computed once per row instead of being
    cloned into every pushed-down filter (which also keeps plans small). They are
    computed in a projection before it, since generators run without generated code.
    """
    staged = df.select("*", *[c.alias(f"__staged_{n}") for n, c in cols.items()])
    packed = F.struct(*[F.col(f"__staged_{n}").alias(n) for n in cols])
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(packed)))


def parse_fortigate(raw: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add envelope columns, the typed-field struct, the ordered key=value pairs and the field map.

    'pairs' keeps every pair in message order; 'fields' is the map view of it
    in which a repeated key keeps its last value. The struct has the fields `names`,
    HOT_FIELDS by default.
    """
    # the header and its parts are columns of their own first, so that no pattern is matched twice
    kept = [F.col(c) for c in raw.columns]
    staged = raw.select(*kept, header_text(F.col("raw")).alias("__header"))
    parts = [part.alias(f"__header{i}") for i, part in enumerate(header_parts(F.col("__header")))]
    staged = staged.select(*kept, *parts)
    env = envelope_columns(F.col("raw"), F.col("received_at"), [F.col(f"__header{i}") for i in range(len(parts))])
    staged = boundary(staged, env).select(*kept, *env)
    return with_fields(boundary(staged, {"hot": space_kv_struct(F.col("message"), names or HOT_FIELDS)}))


def with_fields(df: DataFrame) -> DataFrame:
    """Add the pairs of each message and their map; both cost nothing where they are not used."""
    return df.select("*", space_kv_entries(F.col("message")).alias("pairs")).select("*", entries_to_map(F.col("pairs")).alias("fields"))


def _f(key: str) -> Column:
    return F.col("hot").getField(key)


# Vendor fields promoted to top-level text columns (NULL when absent).
TEXT_FIELDS = [
    "type", "subtype", "vd", "logid", "action", "utmaction", "policytype", "policyid", "policyname",
    "srcip", "dstip", "transip", "tranip", "user", "unauthuser", "dstuser", "group", "srcintf", "dstintf",
    "service", "app", "appcat", "crlevel", "date", "time", "tz", "eventtime", "hostname", "url", "qname", "dstport",
    "ipaddr", "remip", "agent", "sessionid", "crscore", "srcname", "srchwvendor", "dsthwvendor", "srcinetsvc", "dstinetsvc",
    "srcreputation", "dstreputation", "rawdata", "devname",
]
# Vendor fields read as 64-bit integers (NULL unless integer text).
LONG_FIELDS = [
    "srcport", "dstport", "transport", "tranport", "proto", "sessionid", "sentbyte", "rcvdbyte", "sentpkt",
    "rcvdpkt", "duration", "crscore", "icmptype", "icmpcode",
]
# Alternative key spellings used by some log types.
ALIAS_FIELDS = ["src", "dst", "src_port", "dst_port", "session_id"]
# Every key read into a typed column, extracted together in one pass.
HOT_FIELDS = sorted(set(TEXT_FIELDS) | set(LONG_FIELDS) | set(ALIAS_FIELDS))


def dataset_name(log_type: Column, subtype: Column) -> Column:
    """Dataset that an event belongs to, '_unmatched' for lines of no known type."""
    named = F.when(log_type.isin(*ROUTES), F.concat(F.lit("fortinet.fortigate."), log_type, F.lit("."), subtype))
    return F.coalesce(named, F.lit(UNMATCHED))


def fortigate_labels(raw: DataFrame) -> DataFrame:
    """The lines with nothing but their dataset and event_time, for which only five fields are read."""
    parsed = parse_fortigate(raw, ["type", "subtype", "date", "time", "tz"])
    return parsed.select(*raw.columns, dataset_name(_f("type"), _f("subtype")).alias("dataset"),
                         local_time_to_utc(_f("date"), _f("time"), _f("tz")).alias("event_time"))


def fortigate_events(raw: DataFrame) -> DataFrame:
    """Typed FortiGate events: one row per input line, nothing dropped.

    Keeps raw, received_at, peer_ip, the envelope, the field map, promoted text
    fields (names as in the log), integer fields suffixed '_n', and derived
    columns: route, dataset, event_time, tz_defaulted, event_start, validated
    addresses, internal flags, direction, bytes, packets and duration_ns.
    """
    parsed = parse_fortigate(raw)
    # the fields stay one struct while the addresses are keyed, as every further column would be copied at each step;
    # the other spelling of an address only counts where the usual one is absent
    texts = {"src": _f("srcip"), "dst": _f("dstip"), "__s": F.when(_f("srcip").isNull(), _f("src")), "__d": F.when(_f("dstip").isNull(), _f("dst"))}
    named = parsed.select("*", *[text.alias(f"__text_{p}") for p, text in texts.items()])
    keyed = ipf.add_ip_keys(named, {p: f"__text_{p}" for p in texts})
    cols = [F.col(c) for c in parsed.columns]
    cols += [_f(k).alias(k) for k in TEXT_FIELDS]
    cols += [to_long(_f(k)).alias(k + "_n") for k in LONG_FIELDS]
    cols += [
        to_long(F.coalesce(_f("srcport"), _f("src_port"))).alias("source_port"),
        to_long(F.coalesce(_f("dstport"), _f("dst_port"))).alias("destination_port"),
        to_long(F.coalesce(_f("sessionid"), _f("session_id"))).alias("session_id"),
        F.coalesce(_f("srcip"), _f("src")).alias("source_text"),
        F.coalesce(_f("dstip"), _f("dst")).alias("destination_text"),
    ]
    typed = keyed.select(*cols, *[c for c in keyed.columns if c not in parsed.columns])
    t = F.col("type")
    route = F.when(t.isin(*ROUTES), t).otherwise(F.lit(UNMATCHED))
    src_ok = F.when(F.col("src_fam").isNotNull(), F.col("srcip"))
    dst_ok = F.when(F.col("dst_fam").isNotNull(), F.col("dstip"))
    src_int = ipf.internal_from_key(F.col("src_hex"), F.col("src_fam"))
    dst_int = ipf.internal_from_key(F.col("dst_hex"), F.col("dst_fam"))
    both = src_ok.isNotNull() & dst_ok.isNotNull()
    direction = ipf.direction_from_keys(F.col("src_hex"), F.col("src_fam"), F.col("dst_hex"), F.col("dst_fam"))
    derived = [
        route.alias("route"),
        dataset_name(t, F.col("subtype")).alias("dataset"),
        local_time_to_utc(F.col("date"), F.col("time"), F.col("tz")).alias("event_time"),
        tz_defaulted(F.col("date"), F.col("time"), F.col("tz")).alias("tz_defaulted"),
        epoch_ms_prefix(F.col("eventtime")).alias("event_start"),
        F.coalesce(src_ok, F.when(F.col("__s_fam").isNotNull(), F.col("__text___s"))).alias("source_ip"),
        F.coalesce(dst_ok, F.when(F.col("__d_fam").isNotNull(), F.col("__text___d"))).alias("destination_ip"),
        src_ok.alias("src_valid"),
        dst_ok.alias("dst_valid"),
        F.when(both, src_int).alias("source_internal"),
        F.when(both, dst_int).alias("destination_internal"),
        direction.alias("direction"),
        add_or_null(F.col("sentbyte_n"), F.col("rcvdbyte_n")).alias("network_bytes"),
        add_or_null(F.col("sentpkt_n"), F.col("rcvdpkt_n")).alias("network_packets"),
        seconds_to_ns(F.col("duration_n")).alias("duration_ns"),
        rule_id_name(F.col("policyid"), F.col("policyname")).alias("rule_id_name"),
    ]
    return typed.select(*[c for c in typed.columns if not c.startswith("__")], *derived)
