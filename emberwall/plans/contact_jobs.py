"""Jobs that compare an event with what came before it: first contacts of hosts, logins from places too far apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwall.functions import ip as ipf
from emberwall.operators import lookups
from emberwall.plans.fortigate_fields import events
from emberwall.sources.tables import read_table, stored

HOUR, DAY = 3600, 86400
EARTH_RADIUS_KM = 6371.0
#: Faster than an airliner.
TOO_FAST_KMH = 900.0


def contacts(traffic: DataFrame) -> DataFrame:
    """One row per (source_ip, destination_ip): first and last seen, connections, and how many other sources came earlier.

    Takes source_ip, destination_ip and event_time. A pair's rank among those that first
    met the destination in the same hour, added to the count of all earlier hours, gives
    the number of earlier sources; so no task orders all sources of a busy destination.
    """
    pairs = traffic.groupBy("source_ip", "destination_ip").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count("*").alias("connections"))
    pairs = stored(traffic.sparkSession, pairs.withColumn("hour", F.floor(F.unix_seconds("first_seen") / HOUR)), "contacts")
    earlier_hours = Window.partitionBy("destination_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = pairs.groupBy("destination_ip", "hour").agg(F.count("*").alias("sources")).select(
        "destination_ip", "hour", F.coalesce(F.sum("sources").over(earlier_hours), F.lit(0)).alias("before"))
    place = F.rank().over(Window.partitionBy("destination_ip", "hour").orderBy("first_seen")) - 1
    return pairs.withColumn("place", place).join(hours, ["destination_ip", "hour"]).select(
        "source_ip", "destination_ip", "first_seen", "last_seen", "connections", (F.col("before") + F.col("place")).alias("earlier_sources"))


def first_contacts(spark: SparkSession, table_dir: str) -> DataFrame:
    """When each host first contacted each destination, and how many others had done so before."""
    traffic = events(spark, table_dir).where((F.col("route") == "traffic") & F.col("src_valid").isNotNull() & F.col("dst_valid").isNotNull()
                                             & F.col("event_time").isNotNull())
    return contacts(traffic.select(F.col("src_valid").alias("source_ip"), F.col("dst_valid").alias("destination_ip"), "event_time"))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs of lat and lon in degrees, by the haversine formula."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    chord = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(b["lon"] - a["lon"]))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def fast_travels(logins: DataFrame) -> DataFrame:
    """Logins too far from the same user's one before to have been reached in the time between.

    Takes distinct (user_name, at, ip, lat, lon). The one before is looked for within the
    user's day, else it is the last of the user's latest earlier day, so an account that
    many people share is still dealt to several tasks.
    """
    login = F.struct("at", "ip", "lat", "lon")
    days = logins.select("user_name", F.floor(F.unix_seconds("at") / DAY).alias("day"), login.alias("login"))
    by_day = days.groupBy("user_name", "day").agg(F.max("login").alias("latest"))
    carried = by_day.select("user_name", "day", F.lag("latest").over(Window.partitionBy("user_name").orderBy("day")).alias("carried"))
    same_day = F.lag("login").over(Window.partitionBy("user_name", "day").orderBy("login"))
    pairs = days.withColumn("same_day", same_day).join(carried, ["user_name", "day"]).select(
        "user_name", F.coalesce("same_day", "carried").alias("old"), F.col("login").alias("new"))
    hours = (F.unix_micros(F.col("new.at")) - F.unix_micros(F.col("old.at"))) / (HOUR * 1e6)
    far = pairs.where("old is not null").select("*", distance_km(F.col("old"), F.col("new")).alias("distance_km"), hours.alias("hours")).where("distance_km > 0")
    moved = far.withColumn("speed_kmh", F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours")))
    return moved.where(F.col("speed_kmh").isNull() | (F.col("speed_kmh") > TOO_FAST_KMH)).select(
        "user_name", F.col("old.at").alias("from_time"), F.col("old.ip").alias("from_ip"), F.col("new.at").alias("to_time"),
        F.col("new.ip").alias("to_ip"), "distance_km", "speed_kmh")


def impossible_travel(spark: SparkSession, table_dir: str) -> DataFrame:
    """VPN users who log in from two places too far apart to travel between in the time."""
    tunnels = events(spark, table_dir).where((F.col("route") == "event") & (F.col("subtype") == "vpn") & (F.col("action") == "tunnel-up")
                                             & (F.col("user") != "") & F.col("event_time").isNotNull())
    logins = tunnels.select(F.col("user").alias("user_name"), F.col("event_time").alias("at"), F.col("remip").alias("ip")).distinct()
    placed = lookups.longest_prefix_lookups(ipf.add_ip_keys(logins, {"ip": "ip"}), [("ip_hex", "")], read_table(spark, table_dir, "geo_blocks"), ["lat", "lon"])
    return fast_travels(placed.where(F.col("lat").isNotNull()).select("user_name", "at", "ip", "lat", "lon"))
