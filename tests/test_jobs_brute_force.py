"""Jobs without a SQL statement, checked against plain-Python versions of their rules on the small tables."""

from __future__ import annotations

import os
from collections import Counter

import brute
import pytest
from emberwall.plans import appliance_jobs, fortigate_fields, host_jobs, rollup_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.normpath(data_dir)), request.param)
    return path


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_syslog_envelope(spark, table_dir):
    got = fortigate_fields.syslog_envelope(spark, table_dir).select("raw", "priority", "host", "message").collect()
    exp = [(r["raw"], *brute.envelope(r["raw"]).values()) for r in brute.rows(table_dir, "fgt_log")]
    assert _bag(got) == _bag(exp)


def test_kv_pairs(spark, table_dir):
    got = Counter((r.raw, tuple(sorted(r.fields.items()))) for r in
                  fortigate_fields.kv_pairs(spark, table_dir).collect())
    exp = Counter((r["raw"], tuple(sorted(brute.fields(r["raw"]).items()))) for r in brute.rows(table_dir, "fgt_log"))
    assert got == exp


def test_ip_classes(spark, table_dir):
    got = {(r.ip, r.family, r["class"]) for r in fortigate_fields.ip_classes(spark, table_dir).collect()}
    ips = set()
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        ips |= {f[k] for k in ("srcip", "dstip") if f.get(k) is not None}
    exp = {(t, brute.ip(t).version if brute.ip(t) else None, brute.ip_class(t)) for t in ips}
    assert got == exp


def test_traffic_direction_and_locality(spark, table_dir):
    got = _bag(fortigate_fields.traffic_direction(spark, table_dir).collect())
    loc = _bag(fortigate_fields.ip_locality(spark, table_dir).collect())
    exp, exp_loc = [], []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") != "traffic":
            continue
        s, d = brute.internal(f.get("srcip")), brute.internal(f.get("dstip"))
        if s is None or d is None:
            exp.append((r["raw"], None, None, None))
        else:
            dirn = "internal" if s and d else "outbound" if s else "inbound" if d else "external"
            exp.append((r["raw"], s, d, dirn))
        exp_loc.append((r["raw"], *[brute.locality(f.get(k)) for k in ("srcip", "dstip", "transip", "tranip")]))
    assert got == _bag(exp)
    assert loc == _bag(exp_loc)


def test_community_id(spark, table_dir):
    got = _bag(fortigate_fields.community_id(spark, table_dir).collect())
    exp = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") != "traffic":
            continue
        exp.append((r["raw"], brute.community_id(f.get("srcip"), f.get("dstip"), brute.to_long(f.get("proto")),
                                                 brute.to_long(f.get("srcport")), brute.to_long(f.get("dstport")))))
    assert got == _bag(exp)


def test_flow_metrics(spark, table_dir):
    got = _bag(fortigate_fields.flow_metrics(spark, table_dir).collect())
    exp = []

    def add(a, b):
        if a is None or b is None:
            return None
        s = a + b
        return s if -(1 << 63) <= s < (1 << 63) else None

    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") != "traffic":
            continue
        sb, db = brute.to_long(f.get("sentbyte")), brute.to_long(f.get("rcvdbyte"))
        sp, dp = brute.to_long(f.get("sentpkt")), brute.to_long(f.get("rcvdpkt"))
        dur = brute.to_long(f.get("duration"))
        ns = None if dur is None else dur * 10 ** 9
        ns = ns if ns is not None and -(1 << 63) <= ns < (1 << 63) else None
        exp.append((r["raw"], sb, db, add(sb, db), sp, dp, add(sp, dp), ns))
    assert got == _bag(exp)


def test_local_calendar(spark, table_dir):
    import datetime as dt

    got = _bag(fortigate_fields.local_calendar(spark, table_dir).collect())
    exp = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        try:
            t = dt.datetime.fromisoformat(f"{f['date']}T{f['time']}")
            assert len(f["date"]) == 10 and len(f["time"]) == 8
        except (KeyError, ValueError, TypeError, AssertionError):
            continue
        exp.append((r["raw"], t.strftime("%H"), t.strftime("%A"), brute.week_of(t.date())))
    assert got == _bag(exp)


def test_json_body(spark, table_dir):
    got = Counter((r.raw, r.valid, None if r.fields is None else tuple(sorted(r.fields.items())))
                  for r in appliance_jobs.json_body(spark, table_dir).collect())
    exp = Counter()
    for r in brute.rows(table_dir, "appliance_log"):
        if r["listener"] != "fortiweb":
            continue
        import re

        body = re.sub(r"^<[0-9]{1,3}>", "", r["raw"])
        f = brute.json_fields(body)
        exp[(r["raw"], f is not None, None if f is None else tuple(sorted(f.items())))] += 1
    assert got == exp


def _longest(blocks, text):
    a = brute.ip(text)
    if a is None:
        return None
    best = None
    for net, row in blocks:
        if net.version == a.version and a in net and (best is None or net.prefixlen > best[0].prefixlen):
            best = (net, row)
    return best[1] if best else None


def _blocks(table_dir, name):
    import ipaddress

    return [(ipaddress.ip_network(r["cidr"], strict=False), r) for r in brute.rows(table_dir, name)]


def test_asset_context(spark, table_dir):
    blocks = _blocks(table_dir, "asset_ranges")
    got = _bag(fortigate_fields.asset_context(spark, table_dir).collect())
    exp = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") != "traffic":
            continue
        s, d = _longest(blocks, f.get("srcip")), _longest(blocks, f.get("dstip"))
        exp.append((r["raw"], s and s["role"], s and s["critical"], d and d["role"], d and d["critical"]))
    assert got == _bag(exp)


def test_geo_enrichment(spark, table_dir):
    blocks = _blocks(table_dir, "geo_blocks")
    got = _bag(fortigate_fields.geo_enrichment(spark, table_dir).collect())
    exp = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") != "traffic":
            continue
        nat, src = f.get("transip"), f.get("srcip")
        pick = nat if brute.ip_class(nat) == "public" else src if brute.ip_class(src) == "public" else None
        s = _longest(blocks, pick) if pick else None
        dst = f.get("dstip")
        d = _longest(blocks, dst) if brute.ip_class(dst) == "public" else None
        exp.append((r["raw"], pick, s and s["country"], s and s["asn"], d and d["country"], d and d["city"],
                    d and d["asn"], d and d["org"]))
    assert got == _bag(exp)


def test_rollup_enrichment(spark, table_dir):
    blocks = _blocks(table_dir, "geo_blocks")
    rows = [r.asDict() for r in rollup_jobs.rollup_enrichment(spark, table_dir).collect()]
    keys = [c for c in rollup_jobs.DIRECTION_COLUMNS if c not in ("sent_sum", "received_sum", "duration_ns_sum", "risk_max")]
    assert _bag([r[k] for k in keys] for r in rows) == _bag(rollup_jobs.direction_rollup(spark, table_dir).select(keys).collect())
    for r in rows:
        related = []
        for side in ("source", "source_nat", "destination", "destination_nat"):
            place = _longest(blocks, r[f"{side}_ip"]) or {"country": None, "city": None}
            assert (r[f"{side}_country"], r[f"{side}_city"]) == (place["country"], place["city"])
            if brute.ip(r[f"{side}_ip"]) and r[f"{side}_ip"] not in related:
                related.append(r[f"{side}_ip"])
        assert r["related_ip"] == related and r["related_user"] == ([r["user_name"]] if r["user_name"] else [])


def test_panos_threats(spark, table_dir):
    exp = []
    for r in brute.rows(table_dir, "panos_log"):
        f = brute.panos_record(r["raw"])
        f = [x or None for x in f] + [None] * 40
        if f[2] == "THREAT":
            file = f[3] in ("file", "virus", "wildfire-virus", "wildfire")
            exp.append((r["raw"], f[3], f[6], f[7], f[29], f[30] if file else None, f[30] if f[3] == "url" else None, f[31], f[32], f[33]))
    assert exp and _bag(appliance_jobs.panos_threats(spark, table_dir).drop("received_at").collect()) == _bag(exp)


def test_user_attribution(spark, table_dir):
    traffic = fortigate_fields.events(spark, table_dir).where("route = 'traffic'").select("raw", "srcip", "src_valid", "user", "event_time").collect()
    exp = []
    for r in traffic:
        name, inferred = r.user or None, False
        if not name and r.src_valid and r.event_time:
            known = [(o.event_time, o.user) for o in traffic if o.user and o.srcip == r.srcip and o.event_time
                     and 0 <= (r.event_time - o.event_time).total_seconds() <= 8 * 3600]
            if known:
                name, inferred = min(u for t, u in known if t == max(known)[0]), True
        exp.append((r.raw, r.event_time, name, inferred if name else None))
    assert any(x[3] for x in exp) and _bag(host_jobs.user_attribution(spark, table_dir).collect()) == _bag(exp)


def test_user_agent_classes_follow_the_rule_table(spark, table_dir):
    rules = sorted(brute.rows(table_dir, "user_agent_rules"), key=lambda r: r["priority"])
    rows = fortigate_fields.user_agent_classes(spark, table_dir).collect()
    assert rows
    for r in rows:
        for label in ("browser", "os", "device"):
            assert r[label] == next((x[label] for x in rules if x["pattern"] in r.user_agent and x[label] is not None), None)


def test_registered_domains(spark, table_dir):
    rules = {r["suffix"].lower(): r["kind"] for r in brute.rows(table_dir, "domain_suffixes")}
    got = _bag(fortigate_fields.registered_domains(spark, table_dir).collect())
    exp = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        name = f.get("qname") if f.get("qname") is not None else f.get("hostname")
        if name is None:
            continue
        name = name.lower()
        if name.endswith("."):
            name = name[:-1]
        labels = name.split(".")
        if name == "" or brute.ip(name) is not None:
            exp.append((r["raw"], name, None, None, None))
            continue
        depth = None
        for k in range(len(labels), 0, -1):
            cand = ".".join(labels[-k:])
            if rules.get(cand) == "exception":
                depth = k - 1
                break
        if depth is None:
            for k in range(len(labels), 0, -1):
                cand, parent = ".".join(labels[-k:]), ".".join(labels[-(k - 1):]) if k > 1 else None
                if rules.get(cand) == "plain" or (parent is not None and rules.get(parent) == "wildcard"):
                    depth = k
                    break
        depth = depth or 1
        suffix = ".".join(labels[-depth:])
        reg = ".".join(labels[-(depth + 1):]) if len(labels) > depth else None
        sub = ".".join(labels[:len(labels) - depth - 1]) if len(labels) > depth + 1 else None
        exp.append((r["raw"], name, suffix, reg, sub))
    assert got == _bag(exp)


def test_cef_fields(spark, table_dir):
    got = Counter((r.raw, r.device_product, r.name, r.severity, tuple(sorted(r.extension.items())))
                  for r in appliance_jobs.cef_fields(spark, table_dir).collect())
    exp = Counter()
    for r in brute.rows(table_dir, "appliance_log"):
        if r["listener"] != "cortex":
            continue
        c = brute.cef(r["raw"])
        if c is None:
            exp[(r["raw"], None, None, None, ())] += 1
        else:
            h, ext = c
            exp[(r["raw"], h[2], h[5], h[6], tuple(sorted(ext.items())))] += 1
    assert got == exp


def test_kv_dialects(spark, table_dir):
    import re

    got = Counter((r.listener, r.raw, tuple(sorted(r.fields.items())))
                  for r in appliance_jobs.kv_dialects(spark, table_dir).collect())
    exp = Counter()
    for r in brute.rows(table_dir, "appliance_log"):
        if r["listener"] == "fortiadc":
            f = brute.adc_fields(re.sub(r"^<[0-9]{1,3}>", "", r["raw"]))
        elif r["listener"] == "fortiedr":
            body = re.sub(r"^<[0-9]{1,3}>1 \S+ \S+ \S+ \S+ \S+ (?:-|(?:\[[^\]]*\])+) ?", "", r["raw"])
            f = brute.edr_fields(body)
        else:
            continue
        exp[(r["listener"], r["raw"], tuple(sorted(f.items())))] += 1
    assert got == exp


def test_facet_cascade(spark, table_dir):
    from emberwall.plans import exploration

    rows = []
    for r in brute.rows(table_dir, "fgt_log"):
        f = brute.fields(r["raw"])
        if f.get("type") != "traffic":
            continue
        s, d = brute.internal(f.get("srcip")), brute.internal(f.get("dstip"))
        dirn = None if s is None or d is None else (
            "internal" if s and d else "outbound" if s else "inbound" if d else "external")
        rows.append((brute.envelope(r["raw"])["host"], f.get("vd"), f.get("subtype"), dirn))
    exp, sel = [], rows
    for i, facet in enumerate(["host", "vd", "subtype", "direction"]):
        c = Counter(r[i] for r in sel if r[i] is not None)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
        exp += [(facet, k + 1, v, n) for k, (v, n) in enumerate(ranked)]
        if not ranked:
            break
        sel = [r for r in sel if r[i] == ranked[0][0]]
    assert sorted(tuple(r) for r in exploration.facet_values(spark, table_dir).collect()) == sorted(exp)
