"""Key-value dialects turned into MAP<STRING,STRING> columns.

One linear tokenising pattern finds all pairs in a single pass (no look-ahead
over the rest of the line), quotes are stripped per pair, and a repeated key
keeps its last value. Duplicate keys are resolved inside the expression so the
result never depends on the session's map-key policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as plain characters: inside a set, \s makes Java test every character several times slower.
_WS = r" \t\n\x0B\f\r"
# key=value pairs separated by white space; a value is a double-quoted text
# (a missing closing quote runs to the end) or a run of non-space characters.
SPACE_PAIR = rf'(?<![^{_WS}])[^{_WS}="]+=(?:"[^"]*"?|[^{_WS}]*)'
# The same pairs as key, quoted value and plain value, or else text between pairs, so that matches cover the whole line.
_PAIR_OR_REST = rf'(?:([^{_WS}="]+)=(?:"([^"]*)"?[^{_WS}]*|([^{_WS}]*))|[^{_WS}]+)[{_WS}]*|[{_WS}]+'
# Stands for a comma inside double quotes while an item list is split.
_QUOTED_COMMA = "\u0001"


def entries_to_map(entries: Column) -> Column:
    """MAP from an array of (k, v) structs; a repeated key keeps its last value."""
    k = entries.getField("k")
    rk = F.reverse(k)
    rev = F.reverse(entries)
    dedup = F.map_from_entries(
        F.transform(
            F.array_distinct(rk),
            lambda x: F.struct(x.alias("k"), F.element_at(rev, F.array_position(rk, x).cast("int")).getField("v").alias("v")),
        )
    )
    empty = F.create_map().cast("map<string,string>")
    return (
        F.when(F.size(entries) == 0, empty)
        .when(F.size(F.array_distinct(k)) == F.size(entries), F.map_from_entries(entries))
        .otherwise(dedup)
    )


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike trim)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _unquote(v: Column) -> Column:
    """A quoted token without its quotes; the closing quote may be missing (a truncated line)."""
    inner = v.substr(F.lit(2), F.length(v))
    return F.when(v.startswith('"'), F.when(inner.endswith('"'), inner.substr(F.lit(1), F.length(inner) - 1))
                  .otherwise(inner)).otherwise(v)


def space_kv_entries(body: Column) -> Column:
    """array<struct<k,v>> of space-separated key=value pairs, quotes removed."""
    pairs = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(SPACE_PAIR), 0)
    return F.transform(
        pairs,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            _unquote(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("v"),
        ),
    )


def space_kv_struct(body: Column, names: list[str]) -> Column:
    """STRUCT of the named keys' last values among space-separated key=value pairs.

    Reading dozens of keys one map lookup at a time scans the map once per key. Here one
    replacement writes the text as a JSON object, and the JSON reader fills every named
    slot in a single pass (a later duplicate overwrites an earlier one; names are case-sensitive).
    """
    # strings in single quotes, since values may hold double quotes but no escaped ones
    text = F.replace(F.replace(F.coalesce(body, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\u0027"))
    members = F.regexp_replace(text, _PAIR_OR_REST, "'$1':'$2$3',")
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_json(F.concat(F.lit("{"), members, F.lit("'':''}")), schema,
                       {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true", "mode": "PERMISSIVE"})


def space_kv(body: Column) -> Column:
    """MAP of space-separated key=value pairs (FortiGate and similar)."""
    return entries_to_map(space_kv_entries(body))


def split_outside_quotes(text: Column) -> Column:
    """Items between commas, but for commas inside double quotes (a missing closing quote runs to the end).

    Every second part between quote characters is quoted, so no pattern has to
    walk over a value, however long it is.
    """
    parts = F.transform(F.split(text, '"', -1), lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(_QUOTED_COMMA))).otherwise(p))
    return F.transform(F.split(F.array_join(parts, '"'), ",", -1), lambda x: F.replace(x, F.lit(_QUOTED_COMMA), F.lit(",")))


def comma_kv(body: Column) -> Column:
    """MAP of comma-separated key=value items; commas inside double quotes do not split."""
    items = split_outside_quotes(F.coalesce(body, F.lit("")))
    with_sep = F.filter(items, lambda it: it.contains("="))
    entries = F.transform(
        with_sep,
        lambda it: F.struct(
            F.substring_index(it, "=", 1).alias("k"),
            F.regexp_replace(F.substring(it, F.instr(it, "=") + 1, 1 << 30), '"', "").alias("v"),
        ),
    )
    return entries_to_map(entries)


def semicolon_kv_entries(body: Column) -> Column:
    """array<struct<k,v>> of ';'-separated 'key: value' items split at the first ':' and trimmed."""
    items = F.split(F.coalesce(body, F.lit("")), ";", -1)
    with_sep = F.filter(items, lambda it: it.contains(":"))
    return F.transform(
        with_sep,
        lambda it: F.struct(
            strip_ws(F.substring_index(it, ":", 1)).alias("k"),
            strip_ws(F.substring(it, F.instr(it, ":") + 1, 1 << 30)).alias("v"),
        ),
    )


def semicolon_kv(body: Column) -> Column:
    """MAP of ';'-separated 'key: value' items (later colons stay in the value)."""
    return entries_to_map(semicolon_kv_entries(body))


def get(fields: Column, key: str) -> Column:
    """Value of one key, NULL when absent."""
    return F.try_element_at(fields, F.lit(key))


def to_long(text: Column) -> Column:
    """Integer text to a long; anything else (or an overflow) is NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def split_list(text: Column, sep: str) -> Column:
    """Delimited text to an array of trimmed, non-empty items (NULL stays NULL)."""
    parts = F.transform(F.split(text, sep, -1), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")
