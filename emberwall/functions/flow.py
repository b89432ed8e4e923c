"""Flow-level columns: Community ID v1, totals and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwall.functions.ip import ip_family, ip_hex

# ICMP types with a request/reply counterpart (public Community ID specification);
# these flows are two-way, all other ICMP types are one-way.
ICMP4_COUNTERPART = {0: 8, 8: 0, 9: 10, 10: 9, 13: 14, 14: 13, 15: 16, 16: 15, 17: 18, 18: 17}
ICMP6_COUNTERPART = {128: 129, 129: 128, 130: 131, 131: 130, 133: 134, 134: 133, 135: 136, 136: 135,
                     139: 140, 140: 139, 144: 145, 145: 144}


def _hex_int(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")


def _counterpart(icmp_type: Column, table: dict[int, int]) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(icmp_type == k, F.lit(v)) if expr is None else expr.when(icmp_type == k, F.lit(v))
    return expr


def community_id(src_ip: Column, dst_ip: Column, proto: Column, src_port: Column, dst_port: Column,
                 icmp_type: Column | None = None, icmp_code: Column | None = None, seed: int = 0) -> Column:
    """Community ID v1 from address text (see community_id_from_keys)."""
    return community_id_from_keys(ip_hex(src_ip), ip_family(src_ip), ip_hex(dst_ip), ip_family(dst_ip), proto,
                                  src_port, dst_port, icmp_type, icmp_code, seed)


def community_id_from_keys(hs: Column, fam_s: Column, hd: Column, fam_d: Column, proto: Column, src_port: Column,
                           dst_port: Column, icmp_type: Column | None = None, icmp_code: Column | None = None,
                           seed: int = 0) -> Column:
    """Community ID v1 of a flow ('1:' + base64 SHA-1), equal for both directions.

    TCP, UDP and SCTP hash their ports, ICMP and ICMPv6 their type and code,
    other protocols no ports. NULL when an address, the protocol or a needed
    port is missing or invalid.
    """
    with_ports = proto.isin(6, 17, 132)
    is_icmp = proto.isin(1, 58)
    if icmp_type is None:
        icmp_type = F.lit(None).cast("long")
        icmp_code = F.lit(None).cast("long")
    mapped = F.when(proto == 1, _counterpart(icmp_type, ICMP4_COUNTERPART)).otherwise(
        _counterpart(icmp_type, ICMP6_COUNTERPART))
    one_way = is_icmp & mapped.isNull()
    sp = F.when(with_ports, src_port).when(is_icmp, icmp_type)
    dp = F.when(with_ports, dst_port).when(is_icmp, F.coalesce(mapped, icmp_code))
    ports_ok = F.when(with_ports | is_icmp,
                      sp.between(0, 65535) & dp.between(0, 65535)).otherwise(F.lit(True))
    ordered = one_way | (hs < hd) | ((hs == hd) & (F.coalesce(sp, F.lit(0)) <= F.coalesce(dp, F.lit(0))))
    ip1 = F.when(ordered, hs).otherwise(hd)
    ip2 = F.when(ordered, hd).otherwise(hs)
    p1 = F.when(ordered, sp).otherwise(dp)
    p2 = F.when(ordered, dp).otherwise(sp)
    port_hex = F.when(with_ports | is_icmp, F.concat(_hex_int(p1, 4), _hex_int(p2, 4))).otherwise(F.lit(""))
    payload = F.concat(_hex_int(F.lit(seed), 4), ip1, ip2, _hex_int(proto, 2), F.lit("00"), port_hex)
    ok = (fam_s.isNotNull() & (fam_s == fam_d) & proto.between(0, 255)
          & F.coalesce(ports_ok, F.lit(False)))
    return F.when(ok, F.concat(F.lit("1:"), F.base64(F.unhex(F.sha1(F.unhex(payload))))))


def add_or_null(a: Column, b: Column) -> Column:
    """a + b, NULL when either is NULL or the sum overflows a long."""
    return F.try_add(a, b)


def seconds_to_ns(seconds: Column) -> Column:
    """Seconds x 10^9, NULL on overflow."""
    return F.try_multiply(seconds, F.lit(1000000000))


def rule_id_name(policyid: Column, policyname: Column) -> Column:
    """'7 - name' label of a firewall rule ('NoRuleName' when the name is absent)."""
    return F.when(policyid.isNotNull(), F.concat(policyid, F.lit(" - "), F.coalesce(policyname, F.lit("NoRuleName"))))


def whole_sum(column: str) -> Column:
    """Sum of a long column as a long: 0 of no values, NULL where dirty values add up beyond the range."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(0)).try_cast("long")
