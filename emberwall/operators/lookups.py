"""Lookup joins against dimension tables.

Every lookup is a left join that keeps the event on a miss; Spark chooses how to
join by its own size estimates. Address ranges are matched once per distinct
address, by equi-joins on networks, never by a nested-loop range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.sources.tables import stored

# ---------------------------------------------------------------- protocols

def protocol_table(ip_protocols: DataFrame) -> DataFrame:
    """number, keyword (trimmed, NULL when blank) and lower-case transport name."""
    kw = F.regexp_replace(F.col("keyword"), r"^\s+|\s+$", "")
    kw = F.when(kw != "", kw)
    return ip_protocols.select(F.col("number").cast("int").alias("number"), kw.alias("keyword"),
                               F.lower(kw).alias("transport"))


def validate_protocols(protocols: DataFrame) -> None:
    """Fail unless every number lies in 0..255 and appears once."""
    bad = protocols.agg(
        F.count_if(~F.col("number").between(0, 255) | F.col("number").isNull()).alias("out_of_range"),
        (F.count("*") - F.countDistinct("number")).alias("repeats"),
    ).first()
    if bad["out_of_range"] or bad["repeats"]:
        raise ValueError(f"invalid protocol table: {bad['out_of_range']} numbers out of range, "
                         f"{bad['repeats']} repeated")


def add_transport(df: DataFrame, ip_protocols: DataFrame, number_col: str, out: str = "transport") -> DataFrame:
    """Lower-case protocol keyword for a protocol number column (NULL when blank or unknown)."""
    dim = protocol_table(ip_protocols).select(F.col("number").alias("__pn"), F.col("transport").alias(out))
    return df.join(dim, F.col(number_col) == F.col("__pn"), "left").drop("__pn")


def add_protocol_number(df: DataFrame, ip_protocols: DataFrame, name_col: str, out: str = "iana_number") -> DataFrame:
    """Protocol number for a protocol name column, compared case-insensitively."""
    dim = protocol_table(ip_protocols).where(F.col("transport").isNotNull()).select(
        F.col("transport").alias("__pt"), F.col("number").cast("long").alias(out))
    return df.join(dim, F.lower(F.col(name_col)) == F.col("__pt"), "left").drop("__pt")


def add_service_category(df: DataFrame, port_categories: DataFrame, transport_col: str, port_col: str,
                         out: str = "category") -> DataFrame:
    """Service category: tcp/udp by port, other transports by their port-less row, else 'uncategorized'."""
    pc = port_categories.select(F.lower("transport").alias("t"), F.col("port").cast("long").alias("p"), "category")
    by_port = pc.where(F.col("p").isNotNull()).dropDuplicates(["t", "p"]).select(
        F.col("t").alias("__bt"), F.col("p").alias("__bp"), F.col("category").alias("__bc"))
    by_proto = pc.where(F.col("p").isNull()).dropDuplicates(["t"]).select(
        F.col("t").alias("__xt"), F.col("category").alias("__xc"))
    t = F.lower(F.col(transport_col))
    out_df = (df.join(by_port, (t == F.col("__bt")) & (F.col(port_col) == F.col("__bp")) & t.isin("tcp", "udp"), "left")
                .join(by_proto, (t == F.col("__xt")) & ~t.isin("tcp", "udp"), "left"))
    cat = F.when(F.col(transport_col).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("__bc"), F.col("__xc"), F.lit("uncategorized")))
    return out_df.withColumn(out, cat).drop("__bt", "__bp", "__bc", "__xt", "__xc")


def add_waf_description(df: DataFrame, waf_signatures: DataFrame, log_id_col: str, out: str = "description") -> DataFrame:
    dim = waf_signatures.select(F.col("log_id").alias("__wl"), F.col("description").alias(out)).dropDuplicates(["__wl"])
    return df.join(dim, F.col(log_id_col) == F.col("__wl"), "left").drop("__wl")


# ------------------------------------------------------------ address ranges

def parse_ranges(ranges: DataFrame) -> DataFrame:
    """Add family, prefix length and masked network hex key to a table with a 'cidr' column."""
    parts = ranges.select("*", F.substring_index("cidr", "/", 1).alias("__addr"),
                          F.when(F.col("cidr").contains("/"), F.substring_index("cidr", "/", -1).try_cast("int"))
                          .alias("__len"))
    keyed = ipf.add_ip_keys(parts, {"__r": "__addr"})
    width = F.when(F.col("__r_fam") == 4, F.lit(32)).otherwise(F.lit(128))
    plen = F.coalesce(F.col("__len"), width)
    keyed = keyed.select("*", plen.alias("prefix_len")).where(
        F.col("__r_fam").isNotNull() & (F.col("prefix_len") >= 0) & (F.col("prefix_len") <= width))
    keyed = keyed.select("*", F.col("__r_fam").alias("family"))
    net = ipf.mask_hex_expr("__r_hex", "family", "prefix_len")
    return keyed.select("*", net.alias("network")).drop("__addr", "__len", "__r_fam", "__r_hex")


def address_values(addresses: DataFrame, ranges: DataFrame, value_cols: list[str]) -> DataFrame:
    """(address, value_cols) of every hex key in the column `address` that a range contains; the longest range counts.

    Each address is cut to the prefix lengths that the ranges have, at most 33 and 129 of
    them, and joined to the networks once. Every distinct key is looked up once.
    """
    parsed = stored(addresses.sparkSession, parse_ranges(ranges).select("family", "prefix_len", "network", *value_cols), "ranges")
    lengths: dict[int, list[int]] = {4: [], 6: []}
    for r in parsed.select("family", "prefix_len").distinct().collect():
        lengths[r["family"]].append(r["prefix_len"])
    own = lambda family: F.lit(sorted(lengths[family])).cast("array<int>")
    family = F.when(F.length("address") == 8, 4).otherwise(6)
    keys = addresses.where("address is not null").distinct().select("address", family.alias("family"))
    cut = keys.select("*", F.explode(F.when(F.col("family") == 4, own(4)).otherwise(own(6))).alias("prefix_len"))
    cut = cut.select("address", "prefix_len", ipf.mask_hex_expr("address", "family", "prefix_len").alias("network"))
    found = cut.join(parsed.drop("family"), ["network", "prefix_len"])  # networks of 4 and 6 differ in width
    return found.groupBy("address").agg(F.max_by(F.struct(*value_cols), "prefix_len").alias("of")).select("address", "of.*")


def longest_prefix_lookups(df: DataFrame, targets: list[tuple[str, str]], ranges: DataFrame, value_cols: list[str]) -> DataFrame:
    """Attach the values of the longest range that contains an address, for several address columns.

    `targets` has each column of hex keys with the prefix of its output columns. The
    distinct addresses of all columns are looked up together and stored; then each
    column takes one equi-join. Addresses in no range, and nulls, get nulls.
    """
    keys = df.select(F.explode(F.array(*[F.col(c) for c, _ in targets])).alias("address"))
    found = stored(df.sparkSession, address_values(keys, ranges, value_cols), "address_values")
    for i, (column, prefix) in enumerate(targets):
        own = found.select(F.col("address").alias(f"__address{i}"), *[F.col(v).alias(prefix + v) for v in value_cols])
        df = df.join(own, F.col(column) == F.col(f"__address{i}"), "left").drop(f"__address{i}")
    return df


# ---------------------------------------------------------------- domains

def domain_rules(domain_suffixes: DataFrame) -> DataFrame:
    """suffix (lower-case, no surrounding dots) with plain / wildcard / exception flags."""
    s = F.lower(F.regexp_replace(F.col("suffix"), r"^[.*]+|\.+$", ""))
    kind = F.lower(F.col("kind"))
    return (domain_suffixes.select(s.alias("suffix"), kind.alias("kind"))
            .groupBy("suffix")
            .agg(F.max((F.col("kind") == "plain").cast("int")).alias("plain"),
                 F.max((F.col("kind") == "wildcard").cast("int")).alias("wildcard"),
                 F.max((F.col("kind") == "exception").cast("int")).alias("exception")))


def add_registered_domain(df: DataFrame, name_col: str, domain_suffixes: DataFrame) -> DataFrame:
    """suffix, registered_domain and subdomain of a host-name column.

    Rules: plain 'x' makes x a suffix, wildcard 'x' makes every 'label.x' a
    suffix, exception 'y' cancels the wildcard for y (its suffix is y minus its
    first label); the longest suffix wins and the last label is the default.
    One size-checked broadcast join per label depth, longest depth resolved by
    column logic. IP literals get NULL parts.
    """
    rules = domain_rules(domain_suffixes)
    max_depth = rules.select(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    depth = int(max_depth) + 1
    rules_b = rules
    name = F.col(name_col)
    labels = F.split(name, r"\.")
    n = F.size(labels)
    out = df.select("*", labels.alias("__labels"))
    for k in range(1, depth + 1):
        cand = F.when(n >= k, F.array_join(F.slice(F.col("__labels"), -k, k), "."))
        r = rules_b.select(F.col("suffix").alias(f"__s{k}"), F.col("plain").alias(f"__p{k}"),
                           F.col("wildcard").alias(f"__w{k}"), F.col("exception").alias(f"__e{k}"))
        out = out.join(r, cand == F.col(f"__s{k}"), "left")
    # exception at depth k -> suffix depth k-1; the longest exception wins over everything
    exc = None
    for k in range(depth, 0, -1):
        cond = F.col(f"__e{k}") == 1
        exc = F.when(cond, F.lit(k - 1)) if exc is None else exc.when(cond, F.lit(k - 1))
    best = None
    for k in range(depth, 0, -1):
        cond = F.col(f"__p{k}") == 1
        if k > 1:
            cond = cond | ((F.col(f"__w{k - 1}") == 1) & (n >= k))
        best = F.when(cond, F.lit(k)) if best is None else best.when(cond, F.lit(k))
    sdepth = F.coalesce(exc, best, F.lit(1))
    usable = name.isNotNull() & (name != "") & ~ipf.is_ip(name)
    suffix = F.array_join(F.slice(F.col("__labels"), -sdepth, sdepth), ".")
    reg = F.when(n > sdepth, F.array_join(F.slice(F.col("__labels"), -(sdepth + 1), sdepth + 1), "."))
    sub = F.when(n > sdepth + 1, F.array_join(F.slice(F.col("__labels"), 1, n - sdepth - 1), "."))
    out = out.select("*", F.when(usable, suffix).alias("suffix"), F.when(usable, reg).alias("registered_domain"),
                     F.when(usable, sub).alias("subdomain"))
    return out.drop(*[c for c in out.columns if c.startswith("__")])
