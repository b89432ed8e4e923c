"""Security-appliance logs (the 'appliance_log' table) to field maps and events.

One table carries eight products told apart by 'listener'. Each product's
dialect is parsed by a CASE over the listener inside a single projection, so
the table is scanned once whatever mix of products it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwall.functions.kv import comma_kv, entries_to_map, get, semicolon_kv, space_kv, split_list, to_long
from emberwall.functions.syslog import strip_priority

PRODUCTS = ["cortex", "fortiedr", "fortimail", "fortiweb", "fortiappsec", "forticlient", "fortiadc", "fortisandbox"]

# Groups repeat possessively (*+ and ++), or each repeat would take a stack frame of the regular expression engine.
# RFC 5424 header in front of EDR messages.
_EDR_HEADER = r"^<[0-9]{1,3}>1 \S+ \S+ \S+ \S+ \S+ (?:-|(?:\[[^\]]*\])++) ?"
# CEF: seven '|'-separated header fields ('\|' is a literal bar), then the extension.
_CEF_FIELD = r"(?:[^|\\]++|\\.)*+"
_CEF_HEADER = rf"^CEF:(?:{_CEF_FIELD}\|){{7}}"
# extension pairs lie between the spaces before a key of letters and digits; values may hold spaces.
_CEF_NEXT = r"\s+(?=[A-Za-z0-9]+=)"

# A JSON number with what stands before it since the last one; characters of the private use area mark it.
_JSON_NUMBER = (r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])")
_NUMBER_START, _NUMBER_END = "\ue000", "\ue001"


def _unescape_cef(v: Column) -> Column:
    return F.regexp_replace(v, r"\\([\\=|])", "$1")


def cef_parts(raw: Column) -> dict[str, Column]:
    """CEF header fields and extension map of a line (NULLs and an empty map without 'CEF:')."""
    pos = F.instr(raw, "CEF:")
    rec = F.when(pos > 0, F.substring(raw, pos, 1 << 30))
    header = F.regexp_extract(rec, _CEF_HEADER, 0)
    fields = F.regexp_extract_all(F.substring(header, 5, 1 << 30), F.lit(rf"({_CEF_FIELD})\|"), 1)
    ext = F.when(header != "", F.substring(rec, F.length(header) + 1, 1 << 30))
    items = F.split(F.btrim(F.coalesce(ext, F.lit("")), F.lit(" \t\r\n")), _CEF_NEXT, -1)
    pairs = F.filter(items, lambda x: x.rlike("^[A-Za-z0-9]+="))
    entries = F.transform(pairs, lambda p: F.struct(F.substring_index(p, "=", 1).alias("k"),
                                                    _unescape_cef(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("v")))
    names = ["cef_version", "device_vendor", "device_product", "device_version", "signature_id", "name", "severity"]
    out = {n: F.when(header != "", _unescape_cef(fields.getItem(i))) for i, n in enumerate(names)}
    out["extension"] = F.when(header != "", entries_to_map(entries)).otherwise(F.create_map().cast("map<string,string>"))
    return out


def pascal_case(label: Column) -> Column:
    """'Initiated by' -> 'InitiatedBy': words split on non-alphanumerics, each capitalised, joined."""
    words = F.regexp_replace(label, r"[^A-Za-z0-9]+", " ")
    return F.regexp_replace(F.initcap(F.lower(words)), " ", "")


def cef_custom_labels(ext: Column) -> Column:
    """MAP from the PascalCase of csNLabel / fsNLabel to the csN / fsN value."""
    items = [(f"cs{i}", f"cs{i}Label") for i in range(1, 7)] + [(f"fs{i}", f"fs{i}Label") for i in range(1, 3)]
    entries = []
    for val, lab in items:
        v = get(ext, val)
        label = get(ext, lab)
        key = F.when(label.isNotNull(), pascal_case(label)).otherwise(F.lit(lab))
        entries.append(F.when(v.isNotNull(), F.struct(key.alias("k"), v.alias("v"))))
    return entries_to_map(F.array_compact(F.array(*entries)))


def json_items(body: Column) -> Column:
    """A JSON text read as the first of two items of an array, which any text after its first value would break.

    Numbers are read as marked strings, because Spark's reader rewrites decimals.
    """
    marked = F.regexp_replace(body, _JSON_NUMBER, f'$1"{_NUMBER_START}$2{_NUMBER_END}"')
    return F.from_json(F.concat(F.lit("["), marked, F.lit(', {"end of body": ""}]')), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def json_object(items: Column) -> Column:
    """Top-level keys and values, from json_items, of a text that is exactly one JSON object, else NULL; numbers stay as written."""
    whole = (F.size(items) == 2) & F.map_contains_key(items.getItem(1), "end of body")
    # in nested values the quotes around a marked number are still there
    value = lambda v: F.regexp_replace(v, f'"?{_NUMBER_START}|{_NUMBER_END}"?', "")
    entries = F.transform(F.map_entries(items.getItem(0)), lambda e: F.struct(e["key"].alias("k"), value(e["value"]).alias("v")))
    return F.when(whole, entries_to_map(entries))


def appliance_fields(raw: DataFrame) -> DataFrame:
    """Add 'body' and the product's field map 'fields' (NULL map for invalid JSON bodies)."""
    lst = F.col("listener")
    body = (F.when(lst == "fortiedr", F.regexp_replace(F.col("raw"), _EDR_HEADER, ""))
            .when(lst == "cortex", F.when(F.instr(F.col("raw"), "CEF:") > 0,
                                          F.substring(F.col("raw"), F.instr(F.col("raw"), "CEF:"), 1 << 30)))
            .otherwise(strip_priority(F.col("raw"))))
    b = F.col("body")
    staged = raw.select("*", body.alias("body")).select("*", F.when(lst == "fortiweb", json_items(b)).alias("__json"))
    fields = (F.when(lst == "fortiadc", comma_kv(b))
              .when(lst == "fortiedr", semicolon_kv(b))
              .when(lst == "fortiweb", json_object(F.col("__json")))
              .when(lst == "cortex", cef_parts(F.col("raw"))["extension"])
              .otherwise(space_kv(b)))
    return staged.select("*", fields.alias("fields")).drop("__json")


def appliance_dataset(fields: Column, listener: Column) -> Column:
    """Destination dataset of an appliance log ('_unmatched' when its needed field is missing)."""
    def g(k):
        return get(fields, k)

    mt = g("Message Type")
    edr = F.when(mt.isNotNull() & (mt != ""),
                 F.concat(F.lit("fortinet.fortiedr."), F.regexp_replace(F.lower(mt), " ", "_")))
    adc = F.when(g("type").isNotNull() & g("subtype").isNotNull(),
                 F.concat(F.lit("fortinet.fortiadc."), g("type"), F.lit("."), g("subtype")))
    typed = F.when(g("type").isNotNull(), F.concat(F.lit("fortinet."), listener, F.lit("."), g("type")))
    ds = (F.when(listener == "fortiedr", edr)
          .when(listener == "fortiadc", adc)
          .when(listener.isin("fortimail", "fortiweb", "fortiappsec"), typed)
          .when(listener == "cortex", F.when(fields.isNotNull() & (F.size(fields) > 0), F.lit("cortex")))
          .when(listener.isin("forticlient", "fortisandbox"), F.concat(F.lit("fortinet."), listener)))
    return F.coalesce(ds, F.lit("_unmatched"))


def edr_audit_patterns(desc: Column) -> dict[str, Column]:
    """Event id, action, classification, state, application, component and group of an EDR audit sentence.

    The sentences are tried in order and the first match fills the columns.
    """
    pats = [
        (r"^Event (\d+) was (\S+)", {"event_id": 1, "action": 2}),
        (r"^(.+?) to \"?([^\"]*?)\"? for event (\d+)", {"action": 1, "classification": 2, "event_id": 3}),
        (r"^Collector \[.*?\] state was (\S+) to \"?([^\"]*?)\"?$", {"action": 1, "device_state": 2}),
        (r"^Collector \[.*?\] was (\S+) and added to the system", {"action": 1}),
        (r"^Application \[(.*?)\] version \[.*?\] from vendor \[.*?\] was marked as (.+)$", {"application": 1, "action": 2}),
        (r"^Exception from event (\d+) on .*? by \[.*?\] was (\S+)", {"event_id": 1, "action": 2}),
        (r"^Exception from event (?:ID )?(\d+) was created for Collector groups?(?:\(s\))? \[(.*?)\]", {"event_id": 1, "group": 2}),
        (r"^Collector \[(.*?)\] was (\S+) from Collector group \[.*?\] to collector group \[(.*?)\]",
         {"component": 1, "action": 2, "group": 3}),
        (r"^Collector \[.*?\] was (\S+)", {"action": 1}),
    ]
    cols = ["event_id", "action", "classification", "device_state", "application", "component", "group"]
    out = {}
    for c in cols:
        expr = None
        for pat, groups in pats:
            cond = desc.rlike(pat)
            val = (F.regexp_replace(F.regexp_extract(desc, pat, groups[c]), r'^"|"$', "")
                   if c in groups else F.lit(None).cast("string"))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        out[c] = expr
    out["event_id"] = to_long(out["event_id"])
    return out


def edr_rules(fields: Column) -> Column:
    return split_list(get(fields, "Rules List"), ",")
