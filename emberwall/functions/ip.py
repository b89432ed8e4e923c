"""IP address columns built from Spark expressions only.

Spark has no IP type, so every address is turned once into a fixed-width
lower-case hex key (8 digits for IPv4, 32 for IPv6) plus a family (4 or 6).
Hex keys of equal width sort like the numbers they spell, so CIDR tests are
plain string range predicates that stay inside whole-stage code generation.
IPv6 expansion uses higher-order functions, but only rows whose text contains
a colon ever reach that branch.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
# An IPv4 literal inside free text: not glued to further digits or dots.
IPV4_IN_TEXT = rf"(?<![0-9.]){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(?![0-9]|\.[0-9])"
# Candidate IPv6 literal inside free text (validated afterwards).
IPV6_IN_TEXT = (r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){1,6}:(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])"
                r"|[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<=[0-9A-Fa-f]|::))(?![0-9A-Fa-f]|:[0-9A-Fa-f:])")


def _ipv6_pattern() -> str:
    """Anchored pattern of valid IPv6 text, built from the rule: 8 groups, or 6 groups and an
    IPv4 tail, with at most one '::' standing for one or more zero groups."""
    h = "[0-9A-Fa-f]{1,4}"
    v4 = _OCTET.replace("(", "(?:") + r"(?:\." + _OCTET.replace("(", "(?:") + "){3}"

    def forms(total: int, tail: str) -> list[str]:
        sep = ":" if tail else ""
        out = [f"(?:{h}:){{{total - 1}}}{h}" + (":" + tail if tail else "")] if total > 0 else []
        if tail:
            out = [f"(?:{h}:){{{total}}}" + tail]
        for k in range(0, total):
            for m in range(0, total - k):
                left = f"(?:{h}:){{{k - 1}}}{h}" if k > 0 else ""
                right = f"{h}(?::{h}){{{m - 1}}}" if m > 0 else ""
                end = (right + sep + tail) if right else tail
                out.append(left + "::" + end)
        return out

    alts = forms(8, "") + forms(6, v4)
    return "^(?:" + "|".join(alts) + ")$"


IPV6_PATTERN = _ipv6_pattern()


def is_ipv6(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(IPV6_PATTERN), F.lit(False))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ipv4(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(IPV4_PATTERN), F.lit(False))


def _ipv4_hex(c: Column, parts: Column | None = None) -> Column:
    parts = F.split(c, r"\.") if parts is None else parts
    return F.concat(*[F.lpad(F.lower(F.hex(parts.getItem(i).cast("int"))), 2, "0") for i in range(4)])


def ipv4_to_long(c) -> Column:
    """IPv4 text to its 32-bit value as a long; NULL for anything else."""
    c = _col(c)
    parts = F.split(c, r"\.")
    value = (
        parts.getItem(0).cast("long") * 16777216
        + parts.getItem(1).cast("long") * 65536
        + parts.getItem(2).cast("long") * 256
        + parts.getItem(3).cast("long")
    )
    return F.when(is_ipv4(c), value)


def _ipv6_parts(c: Column):
    """Validity flag and 32-digit hex key of IPv6 text (NULL key when invalid)."""
    s = F.lower(c)
    tail_re = r"^(.*:)([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})$"
    v4_tail = F.regexp_extract(s, tail_re, 2)
    has_v4 = v4_tail != F.lit("")
    v4_hex = _ipv4_hex(v4_tail)
    s2 = F.when(
        has_v4,
        F.concat(F.regexp_extract(s, tail_re, 1), F.substring(v4_hex, 1, 4), F.lit(":"), F.substring(v4_hex, 5, 4)),
    ).otherwise(s)
    halves = F.split(s2, "::", -1)
    n_halves = F.size(halves)
    head = halves.getItem(0)
    tail = F.when(n_halves == 2, halves.getItem(1))
    empty = F.array().cast("array<string>")
    head_groups = F.when(head == "", empty).otherwise(F.split(head, ":", -1))
    tail_groups = F.when(tail.isNull() | (tail == ""), empty).otherwise(F.split(tail, ":", -1))
    n = F.size(head_groups) + F.size(tail_groups)
    groups_ok = F.forall(F.concat(head_groups, tail_groups), lambda g: g.rlike("^[0-9a-f]{1,4}$"))
    count_ok = F.when(n_halves == 2, n <= 7).when(n_halves == 1, n == 8).otherwise(F.lit(False))
    v4_ok = ~has_v4 | v4_tail.rlike(IPV4_PATTERN)
    valid = c.contains(":") & c.rlike("^[0-9A-Fa-f:.]+$") & (n_halves <= 2) & count_ok & groups_ok & v4_ok

    def pad(groups):
        return F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")

    hexkey = F.concat(pad(head_groups), F.repeat(F.lit("0000"), F.greatest(F.lit(0), 8 - n)), pad(tail_groups))
    return valid, hexkey


def add_ip_keys(df, columns: dict[str, str]):
    """Add '<p>_fam' (4, 6 or NULL) and '<p>_hex' for each prefix -> address column.

    The IPv6 expansion is staged over a few projections so every
    intermediate is computed once per row and expression trees stay small.
    """
    tail_re = r"^(.*:)([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})$"
    stage = []
    for p, c in columns.items():
        txt = F.col(c)
        low = F.lower(txt)
        v4_tail = F.regexp_extract(low, tail_re, 2)
        is6 = txt.contains(":") & txt.rlike("^[0-9A-Fa-f:.]+$")
        stage += [
            F.coalesce(txt.rlike(IPV4_PATTERN), F.lit(False)).alias(f"__ipk_{p}_is4"),
            F.coalesce(is6, F.lit(False)).alias(f"__ipk_{p}_is6"),
            F.when(is6, low).alias(f"__ipk_{p}_low"),
            F.when(is6, v4_tail).alias(f"__ipk_{p}_v4t"),
        ]
    df = df.select("*", *stage)
    stage = []
    for p in columns:
        low, v4t = F.col(f"__ipk_{p}_low"), F.col(f"__ipk_{p}_v4t")
        v4_hex = _ipv4_hex(v4t)
        s2 = F.when(
            v4t != "",
            F.concat(F.regexp_extract(low, tail_re, 1), F.substring(v4_hex, 1, 4), F.lit(":"), F.substring(v4_hex, 5, 4)),
        ).otherwise(low)
        stage += [
            F.split(s2, "::", -1).alias(f"__ipk_{p}_halves"),
            ((v4t == "") | v4t.rlike(IPV4_PATTERN)).alias(f"__ipk_{p}_v4ok"),
        ]
    df = df.select("*", *stage)
    stage = []
    empty = F.array().cast("array<string>")
    for p, c in columns.items():
        halves = F.col(f"__ipk_{p}_halves")
        head = halves.getItem(0)
        tail = F.when(F.size(halves) == 2, halves.getItem(1))
        stage += [
            F.when(head == "", empty).otherwise(F.split(head, ":", -1)).alias(f"__ipk_{p}_hg"),
            F.when(tail.isNull() | (tail == ""), empty).otherwise(F.split(tail, ":", -1)).alias(f"__ipk_{p}_tg"),
            F.when(F.col(f"__ipk_{p}_is4"), F.split(F.col(c), r"\.")).alias(f"__ipk_{p}_octets"),
        ]
    df = df.select("*", *stage)
    stage = []
    for p, c in columns.items():
        hg, tg, halves = F.col(f"__ipk_{p}_hg"), F.col(f"__ipk_{p}_tg"), F.col(f"__ipk_{p}_halves")
        n = F.size(hg) + F.size(tg)
        v6_ok = F.col(f"__ipk_{p}_is6") & F.coalesce(F.col(c).rlike(IPV6_PATTERN), F.lit(False))

        def pad(groups):
            return F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")

        v6_hex = F.concat(pad(hg), F.repeat(F.lit("0000"), F.greatest(F.lit(0), 8 - n)), pad(tg))
        is4 = F.col(f"__ipk_{p}_is4")
        stage += [
            F.when(is4, F.lit(4)).when(v6_ok, F.lit(6)).alias(f"__ipk_{p}_fam"),
            F.when(is4, _ipv4_hex(F.col(c), F.col(f"__ipk_{p}_octets"))).when(v6_ok, v6_hex).alias(f"__ipk_{p}_hex"),
        ]
    # the keys leave through a one-row generator so that predicates on them are
    # not rewritten into the whole expansion above (see operators.fortigate.boundary)
    kept = [F.col(f"`{x}`") for x in df.columns if not x.startswith("__ipk_")]
    keys = F.struct(*[F.col(f"__ipk_{p}_{part}").alias(f"{p}_{part}") for p in columns for part in ("fam", "hex")])
    return df.select(*kept, *stage).select(*kept, F.inline(F.array(keys)))


def ip_family(c) -> Column:
    """4 for IPv4 text, 6 for IPv6 text (including '::ffff:1.2.3.4'), NULL otherwise."""
    c = _col(c)
    return F.when(is_ipv4(c), F.lit(4)).when(is_ipv6(c), F.lit(6))


def ip_hex(c) -> Column:
    """Fixed-width lower-case hex key of an address, NULL when the text is not an address."""
    c = _col(c)
    _, v6_hex = _ipv6_parts(c)
    return F.when(is_ipv4(c), _ipv4_hex(c)).when(is_ipv6(c), v6_hex)


def is_ip(c) -> Column:
    c = _col(c)
    return F.coalesce(ip_family(c).isNotNull(), F.lit(False))


def valid_ip_or_null(c) -> Column:
    """The text itself when it is a valid IPv4 or IPv6 address, else NULL."""
    c = _col(c)
    return F.when(is_ip(c), c)


def cidr_bounds(cidr: str) -> tuple[int, str, str]:
    """Family and inclusive hex bounds of a CIDR literal."""
    net = ipaddress.ip_network(cidr, strict=False)
    width = 8 if net.version == 4 else 32
    lo = format(int(net.network_address), f"0{width}x")
    hi = format(int(net.broadcast_address), f"0{width}x")
    return net.version, lo, hi


def in_cidrs(hexkey: Column, family: Column, cidrs) -> Column:
    """True when the address lies in any of the CIDR literals."""
    tests = []
    for cidr in cidrs:
        fam, lo, hi = cidr_bounds(cidr)
        tests.append((family == fam) & hexkey.between(lo, hi))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


# Address classes, tested in this order; the first match wins and any other
# valid address is 'public'.
IP_CLASSES = [
    ("private", ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7"]),
    ("loopback", ["127.0.0.0/8", "::1/128"]),
    ("link_local", ["169.254.0.0/16", "fe80::/10"]),
    ("multicast", ["224.0.0.0/4", "ff00::/8"]),
    ("carrier_nat", ["100.64.0.0/10"]),
    ("documentation", ["192.0.0.0/24", "192.0.2.0/24", "198.51.100.0/24", "203.0.113.0/24", "2001:db8::/32"]),
    ("reserved", ["240.0.0.0/4", "2001::/23", "4000::/2"]),
    ("discard", ["100::/64"]),
    ("6to4_tunnel", ["2002::/16"]),
    ("ipv4_mapped", ["::ffff:0:0/96"]),
    ("unspecified", ["::/128"]),
    ("ipv4_translated", ["::ffff:0:0:0/96"]),
]

# A side of a flow is internal when its class is one of these.
INTERNAL_CLASSES = ["private", "loopback", "link_local", "multicast", "carrier_nat"]

# IPv4 locality: private ranges first, then the special blocks, else public.
IPV4_LOCALITY = [
    ("private", ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]),
    ("loopback", ["127.0.0.0/8"]),
    ("link-local", ["169.254.0.0/16"]),
    ("multicast", ["224.0.0.0/4"]),
]


def ip_class_from_key(hexkey: Column, family: Column) -> Column:
    expr = None
    for name, cidrs in IP_CLASSES:
        test = in_cidrs(hexkey, family, cidrs)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.when(family.isNotNull(), F.lit("public"))


def ip_class(c) -> Column:
    """One of the 13 address classes; NULL when the text is not an address."""
    c = _col(c)
    return ip_class_from_key(ip_hex(c), ip_family(c))


def internal_from_key(hexkey: Column, family: Column) -> Column:
    cidrs = [cidr for name, cs in IP_CLASSES if name in INTERNAL_CLASSES for cidr in cs]
    return F.when(family.isNotNull(), F.coalesce(in_cidrs(hexkey, family, cidrs), F.lit(False)))


def direction_from_keys(src_hex: Column, src_family: Column, dst_hex: Column, dst_family: Column) -> Column:
    """internal, outbound, inbound or external from the two endpoints; NULL unless both are addresses."""
    src, dst = internal_from_key(src_hex, src_family), internal_from_key(dst_hex, dst_family)
    return (F.when(src.isNull() | dst.isNull(), F.lit(None).cast("string"))
            .when(src & dst, F.lit("internal")).when(src, F.lit("outbound")).when(dst, F.lit("inbound")).otherwise(F.lit("external")))


def is_internal(c) -> Column:
    """True/False for valid addresses by the internal-network rule, NULL otherwise."""
    c = _col(c)
    return internal_from_key(ip_hex(c), ip_family(c))


def ipv4_locality(c) -> Column:
    """private, loopback, link-local, multicast or public for IPv4 text; NULL otherwise."""
    c = _col(c)
    return locality_from_key(F.when(is_ipv4(c), _ipv4_hex(c)), F.when(is_ipv4(c), F.lit(4)))


def locality_from_key(key: Column, fam: Column) -> Column:
    """IPv4 locality from a hex key and family (IPv6 and invalid give NULL)."""
    fam = F.when(fam == 4, fam)
    expr = None
    for name, cidrs in IPV4_LOCALITY:
        test = in_cidrs(key, fam, cidrs)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.when(fam.isNotNull(), F.lit("public"))


def mask_hex_expr(hexkey: str, family: str, prefix_len: str) -> Column:
    """SQL form of the network part of a hex key (column names as arguments)."""
    return F.expr(
        f"""
        CASE WHEN {hexkey} IS NULL OR {prefix_len} IS NULL THEN NULL ELSE
        concat(
          substr({hexkey}, 1, cast(floor({prefix_len} / 4) AS int)),
          CASE WHEN {prefix_len} % 4 = 0 THEN '' ELSE
            lower(conv(cast(
              cast(conv(substr({hexkey}, cast(floor({prefix_len} / 4) AS int) + 1, 1), 16, 10) AS int)
              & (15 - (cast(pow(2, 4 - {prefix_len} % 4) AS int) - 1)) AS string), 10, 16))
          END,
          repeat('0', (CASE WHEN {family} = 4 THEN 8 ELSE 32 END)
                      - cast(floor({prefix_len} / 4) AS int)
                      - CASE WHEN {prefix_len} % 4 = 0 THEN 0 ELSE 1 END)
        ) END
        """
    )


def first_ip_in_text(c) -> Column:
    """Leftmost valid IPv4 or IPv6 literal inside free text, NULL when there is none."""
    c = _col(c)
    v4 = F.regexp_extract(c, IPV4_IN_TEXT, 0)
    v4_found = F.when(v4 != "", v4)
    v6_cands = F.regexp_extract_all(c, F.lit(IPV6_IN_TEXT), 0)
    v6_found = F.filter(v6_cands, lambda x: is_ip(x) & x.contains(":"))
    first_v6 = F.when(F.size(v6_found) > 0, F.element_at(v6_found, 1))
    v4_idx = F.when(v4_found.isNotNull(), F.regexp_instr(c, F.lit(IPV4_IN_TEXT)))
    v6_idx = F.when(first_v6.isNotNull(), F.instr(c, first_v6))
    return (
        F.when(v4_found.isNull() & first_v6.isNull(), F.lit(None).cast("string"))
        .when(first_v6.isNull(), v4_found)
        .when(v4_found.isNull(), first_v6)
        .when(v4_idx <= v6_idx, v4_found)
        .otherwise(first_v6)
    )
