"""Jobs about hosts and devices across products: inventory, silences, detections in context, who talks to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.functions.kv import get
from emberwall.functions.syslog import envelope_columns
from emberwall.functions.times import edr_local_time
from emberwall.operators import appliances as ap
from emberwall.operators.fortigate import boundary
from emberwall.operators.panos import panos_records
from emberwall.plans.fortigate_fields import events
from emberwall.sources.tables import LOG_TABLES, read_table, stored

PRIVATE = ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7"]
#: Products that run on the host itself.
AGENTS = ["cortex", "forticlient", "fortiedr"]
HOUR = 3600
DAMPING = 0.85
#: Importance is settled when a round changes no host's by more than this share of it.
SETTLED = 1e-4


def _parsed(logs: DataFrame) -> DataFrame:
    """Appliance logs with their field map `parsed`, which is built once per row however often it is used."""
    return boundary(ap.appliance_fields(logs).drop("body"), {"parsed": F.col("fields")}).drop("fields")


def edr_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """First seen, last seen and reported times of EDR messages in UTC.

    The console writes no zone, so the default one applies; the stored table tags
    every row that has a time 'tz_defaulted'.
    """
    logs = _parsed(read_table(spark, table_dir, "edr_log").withColumn("listener", F.lit("fortiedr")))
    names = {"first_seen": "First Seen", "last_seen": "Last Seen", "reported_at": "Date and Time"}
    texts = boundary(logs.select("raw", "parsed"), {name: get(F.col("parsed"), key) for name, key in names.items()})
    times = boundary(texts.select("raw", *names), {f"{name}_utc": edr_local_time(F.col(name)) for name in names}).select(
        "raw", *[F.col(f"{name}_utc").alias(name) for name in names])
    tags = F.when(F.coalesce(*names).isNotNull(), F.array(F.lit("tz_defaulted"))).otherwise(F.array().cast("array<string>"))
    return stored(spark, times.withColumn("tags", tags), "edr_times").drop("tags")


def silences(logs: DataFrame, device: str, at: str, seconds: int = HOUR) -> DataFrame:
    """Spans of more than `seconds` without a log of a device; the last one may be open (no resumed_at).

    Logs are first reduced to the earliest and latest of every device and span of
    `seconds`. A silence never fits into one such span, so none is lost, and a busy
    device costs no more than a quiet one.
    """
    width = seconds * 1_000_000
    spans = (logs.where(F.col(device).isNotNull() & F.col(at).isNotNull())
             .groupBy(device, F.floor(F.unix_micros(at) / width).alias("span")).agg(F.min(at).alias("first"), F.max(at).alias("last")))
    latest = spans.select(F.max("last")).scalar()
    resumed = F.lead("first").over(Window.partitionBy(device).orderBy("span"))
    ends = spans.select(device, F.col("last").alias("silent_from"), resumed.alias("resumed_at")).withColumn("until", F.coalesce("resumed_at", latest))
    silent = F.unix_micros("until") - F.unix_micros("silent_from")
    return ends.where(silent > width).select(device, "silent_from", "resumed_at", F.floor(silent / 1_000_000).alias("silent_s"))


def log_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Devices that sent nothing for over an hour, or fell silent for good, over all raw log tables."""
    first, *more = [read_table(spark, table_dir, name).select("peer_ip", "received_at") for name in LOG_TABLES]
    for logs in more:
        first = first.unionByName(logs)
    return silences(first, "peer_ip", "received_at")


def inventory(seen: DataFrame) -> DataFrame:
    """One row per private address of (product, ip, received_at) rows: who sees it, how often, and from when to when."""
    counted = seen.where(F.col("ip").isNotNull()).groupBy("ip", "product").agg(
        F.count("*").alias("logs"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
    private = ipf.add_ip_keys(counted, {"host": "ip"}).where(ipf.in_cidrs(F.col("host_hex"), F.col("host_fam"), PRIVATE))
    hosts = private.groupBy("ip").agg(F.sort_array(F.collect_set("product")).alias("products"), F.sum("logs").alias("logs"),
                                      F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return hosts.select("ip", "products", F.arrays_overlap("products", F.array(*map(F.lit, AGENTS))).alias("has_agent"),
                        "logs", "first_seen", "last_seen")


def host_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every internal host with the products that see it; those without an agent have has_agent false."""
    firewall = events(spark, table_dir).select(F.lit("fortigate").alias("product"), F.col("source_ip").alias("ip"), "received_at")
    panos = (panos_records(read_table(spark, table_dir, "panos_log")).where(F.col("log_type").isin("TRAFFIC", "THREAT"))
             .select(F.lit("panos").alias("product"), F.col("f").getItem(6).alias("ip"), "received_at"))
    fields, listener = F.col("parsed"), F.col("listener")
    own = (F.when(listener == "cortex", get(fields, "src")).when(listener == "fortiedr", get(fields, "Source IP"))
           .when(listener == "forticlient", get(fields, "deviceip")))
    agents = boundary(_parsed(read_table(spark, table_dir, "appliance_log").where(listener.isin(AGENTS))), {"ip": own})
    agents = agents.select(listener.alias("product"), "ip", "received_at")
    return inventory(firewall.unionByName(panos).unionByName(agents))


def incidents(alerts: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Runs of alerts about one private host in which each comes at most `seconds` after the one before.

    Takes (product, host, at) rows. Alerts in the same span of `seconds` always belong
    together, so they are first summed by host and span: however many alerts a host has,
    only its spans are put in order.
    """
    width = seconds * 1_000_000
    spans = alerts.where(F.col("host").isNotNull()).groupBy("host", F.floor(F.unix_micros("at") / width).alias("span")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("alerts"), F.collect_set("product").alias("products"))
    private = ipf.add_ip_keys(spans, {"own": "host"}).where(ipf.in_cidrs(F.col("own_hex"), F.col("own_fam"), PRIVATE))
    order = Window.partitionBy("host").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = private.withColumn("starts", F.when(pause <= width, 0).otherwise(1)).withColumn("incident", F.sum("starts").over(order))
    return numbered.groupBy("host", "incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("products")))).alias("products")).drop("incident")


def host_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts of all products about the same internal host, joined into incidents; repeated lines count once."""
    columns = ["product", "host", "raw", "received_at"]
    firewall = events(spark, table_dir).where(F.col("route").isin("traffic", "utm") & (F.col("crscore") != ""))
    firewall = firewall.select(F.lit("fortigate").alias("product"), F.col("source_text").alias("host"), "raw", "received_at")
    panos = (panos_records(read_table(spark, table_dir, "panos_log")).where(F.col("log_type") == "THREAT")
             .select(F.lit("panos").alias("product"), F.col("f").getItem(6).alias("host"), "raw", "received_at"))
    fields, listener = F.col("parsed"), F.col("listener")
    own = (F.when(listener == "cortex", get(fields, "src"))
           .when((listener == "fortiedr") & (get(fields, "Message Type") == "Security Event"), get(fields, "Source IP"))
           .when(listener.isin("fortiweb", "fortiappsec") & (get(fields, "type") == "attack"), get(fields, "dst")))
    logs = read_table(spark, table_dir, "appliance_log").where(listener.isin("cortex", "fortiedr", "fortiweb", "fortiappsec"))
    others = boundary(_parsed(logs), {"host": own}).select(listener.alias("product"), *columns[1:])
    alerts = firewall.unionByName(panos).unionByName(others).where(F.col("host").isNotNull())
    once = alerts.select("product", "host", F.col("received_at").alias("at"), F.sha2("raw", 256).alias("line")).distinct()
    return incidents(once)


def traffic_around(detections: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add each detection's connections in the hour before and after it, and destinations that are new in the second.

    Detections need source_ip and detected_at, traffic srcip, dstip and event_time.
    Both meet by address and hour, so a busy source is split by time.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / HOUR)
    asked = (detections.where(F.col("source_ip").isNotNull() & F.col("detected_at").isNotNull()).select("source_ip", "detected_at").distinct()
             .withColumn("hour", F.explode(F.sequence(hour("detected_at") - 1, hour("detected_at") + 1))))
    flows = (traffic.where(F.col("srcip").isNotNull() & F.col("event_time").isNotNull()).groupBy("srcip", "dstip", "event_time")
             .agg(F.count("*").alias("n")).withColumn("hour", hour("event_time")))
    late = F.unix_micros("event_time") - F.unix_micros("detected_at")
    near = F.col("source_ip") == F.col("srcip")
    met = asked.join(flows, near & (asked["hour"] == flows["hour"])).where(late.between(-HOUR * 1_000_000, HOUR * 1_000_000))
    by_target = met.groupBy("source_ip", "detected_at", "dstip").agg(
        F.sum(F.when(late < 0, F.col("n")).otherwise(0)).alias("before"), F.sum(F.when(late >= 0, F.col("n")).otherwise(0)).alias("after"))
    fresh = F.col("dstip").isNotNull() & (F.col("before") == 0) & (F.col("after") > 0)
    counts = by_target.groupBy("source_ip", "detected_at").agg(
        F.sum("before").alias("connections_before"), F.sum("after").alias("connections_after"), F.count_if(fresh).alias("new_destinations"))
    known = F.col("source_ip").isNotNull() & F.col("detected_at").isNotNull()
    names = ["connections_before", "connections_after", "new_destinations"]
    return detections.join(counts, ["source_ip", "detected_at"], "left").select(
        *detections.columns, *[F.when(known, F.coalesce(n, F.lit(0).cast("long"))).alias(n) for n in names])


def detection_context(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the host of each endpoint detection did on the network in the hour before and after it."""
    logs = _parsed(read_table(spark, table_dir, "appliance_log").where(F.col("listener") == "fortiedr"))
    found = boundary(logs, {"kind": get(F.col("parsed"), "Message Type"), "host": get(F.col("parsed"), "Source IP"),
                            "detected_at": envelope_columns(F.col("raw"), F.col("received_at"))["header_time"]})
    detections = found.where(F.col("kind") == "Security Event").select("raw", "detected_at", ipf.valid_ip_or_null("host").alias("source_ip"))
    traffic = events(spark, table_dir).where(F.col("route") == "traffic").select("srcip", "dstip", "event_time")
    return traffic_around(detections, traffic)


def importance(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Hosts of distinct (source, target) links with their links out and in and their PageRank.

    A round joins the links to their source's share and sums by target, which
    combines within tasks before the shuffle. Hosts without links out give theirs
    to all. Rounds go on until the values are settled; each is stored, so a lost
    executor repeats one round at most.
    """
    degrees = (links.select(F.col("source").alias("host"), F.lit(1).alias("out"), F.lit(0).alias("in"))
               .unionByName(links.select(F.col("target").alias("host"), F.lit(0).alias("out"), F.lit(1).alias("in")))
               .groupBy("host").agg(F.sum("out").alias("peers_out"), F.sum("in").alias("peers_in")))
    degrees = stored(spark, degrees, "host_degrees")
    hosts = degrees.count()
    ranks, change = degrees.select("*", F.lit(1.0 / max(hosts, 1)).alias("importance"), F.lit(1.0).alias("change")), float(hosts > 0)
    while change > SETTLED:
        idle = ranks.agg(F.coalesce(F.sum(F.when(F.col("peers_out") == 0, F.col("importance"))), F.lit(0.0))).first()[0]
        shares = ranks.where("peers_out > 0").select(F.col("host").alias("source"), (F.col("importance") / F.col("peers_out")).alias("share"))
        received = links.join(shares, "source").groupBy(F.col("target").alias("host")).agg(F.sum("share").alias("received"))
        new = F.lit((1 - DAMPING + DAMPING * idle) / hosts) + DAMPING * F.coalesce("received", F.lit(0.0))
        moved = ranks.join(received, "host", "left").select("host", "peers_out", "peers_in", new.alias("importance"),
                                                            (F.abs(new - F.col("importance")) / F.col("importance")).alias("change"))
        ranks = stored(spark, moved, "host_ranks")
        change = ranks.agg(F.max("change")).first()[0]
    return ranks.drop("change")


def attribute_users(traffic: DataFrame, hours: int = 8) -> DataFrame:
    """Add user_name and inferred to traffic with srcip, src_valid, user and event_time.

    A row without a user gets that of the latest named row of its address, at most
    `hours` earlier. Time is cut into spans of that length: the name comes from the row's
    own span or from the end of the one before. Rows of an address and second count as
    one, so a span holds few, however busy the address is.
    """
    width = hours * 3600
    named = F.when(F.col("user") != "", F.col("user"))
    at, span = F.unix_seconds("event_time"), F.floor(F.unix_seconds("event_time") / width)
    moments = (traffic.where(F.col("src_valid").isNotNull() & F.col("event_time").isNotNull())
               .groupBy("srcip", "event_time").agg(F.min(named).alias("name")).select("*", span.alias("span"), F.when(F.col("name").isNotNull(), F.struct(at.alias("at"), "name")).alias("known")))
    last = moments.groupBy("srcip", (F.col("span") + 1).alias("span")).agg(F.max("known").alias("before")).where("before is not null")
    so_far = F.last("known", ignorenulls=True).over(Window.partitionBy("srcip", "span").orderBy("event_time"))
    found = moments.select("srcip", "event_time", "span", so_far.alias("own")).join(last, ["srcip", "span"], "left")
    latest = F.coalesce("own", "before")
    users = found.where(at - latest["at"] <= width).select(F.col("srcip").alias("__ip"), F.col("event_time").alias("__at"), latest["name"].alias("__name"))
    joined = traffic.join(users, (F.col("srcip") == F.col("__ip")) & (F.col("event_time") == F.col("__at")), "left")
    name = F.coalesce(named, F.col("__name"))
    return joined.select(*traffic.columns, name.alias("user_name"), F.when(name.isNotNull(), named.isNull()).alias("inferred"))


def user_attribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """The probable user of every traffic log, from its own fields or the latest named log of its source."""
    traffic = events(spark, table_dir).where(F.col("route") == "traffic").select("raw", "srcip", "src_valid", "user", "event_time")
    return attribute_users(traffic).select("raw", "event_time", "user_name", "inferred")


def host_graph(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hosts ranked by their importance among those that talk to one another; stores the links and the hosts."""
    traffic = events(spark, table_dir).where((F.col("route") == "traffic") & (F.col("src_valid") != F.col("dst_valid")))
    links = traffic.groupBy(F.col("src_valid").alias("source"), F.col("dst_valid").alias("target")).agg(
        F.count("*").alias("connections"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    return stored(spark, importance(spark, stored(spark, links, "host_links").select("source", "target")), "hosts")
