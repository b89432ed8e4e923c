"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.sources.tables import ensure_checkpoint_dir


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]


def connected_components(spark: SparkSession, edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge list; component is the smallest node reachable.

    Each round points all larger neighbours of a node at its smallest neighbour,
    then all smaller ones, so long chains shrink by a constant factor per round
    and the number of rounds grows with the logarithm of the graph, not with its
    longest path. Links live in the cluster and are checkpointed every round;
    only a row count and a checksum reach the driver. Self links and edges with
    a null end are ignored; an empty edge list gives an empty result.
    """
    ensure_checkpoint_dir(spark)
    links = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where((F.col(a).isNotNull()) & (F.col(b).isNotNull()) & (F.col("hi") != F.col("lo")))
             .distinct().checkpoint())
    seen = _signature(links)
    while seen[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.min("v").alias("v0")).select("u", F.least("u", "v0").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(root, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(root.select("hi", "m")))
        links = small.distinct().checkpoint()
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(links.select("lo", "lo").distinct()))
