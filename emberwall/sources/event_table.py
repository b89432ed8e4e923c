"""An event table that grows by deliveries and never rewrites what it holds.

Every load writes its own folder, partitioned by dataset and event date, and
enters the ledger only once that folder is complete. Readers take the folders
of the ledger, so a load that was cut off is never seen and can be repeated.
One process loads a table at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.functions.times import utc_date

_LEDGER = "delivery string, load string"


def _ledger(spark: SparkSession, path: str) -> str:
    """Folder of the table's ledger; a new table gets an empty one."""
    folder = os.path.join(path, "ledger")
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(folder)
    return folder


def loaded(spark: SparkSession, path: str) -> dict[str, str]:
    """Deliveries that the table holds, with the folder of each: one entry per load, however large."""
    return {r.delivery: r.load for r in spark.read.schema(_LEDGER).parquet(_ledger(spark, path)).collect()}


def append_delivery(spark: SparkSession, path: str, delivery: str, events: DataFrame) -> bool:
    """Store the events of a delivery, unless the table holds it already; says whether it did.

    `events` needs dataset and event_time. Events without a time go to the
    partition without a date.
    """
    if delivery in loaded(spark, path):
        return False
    load = uuid.uuid4().hex
    dated = events.withColumn("event_date", utc_date(F.col("event_time"))).hint("rebalance", "dataset", "event_date")
    dated.write.partitionBy("dataset", "event_date").parquet(os.path.join(path, "events", f"load={load}"))
    spark.createDataFrame([(delivery, load)], _LEDGER).coalesce(1).write.mode("append").parquet(_ledger(spark, path))
    return True


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All events of the table, with their partition columns dataset and event_date. It must hold a delivery."""
    root = os.path.join(path, "events")
    folders = [os.path.join(root, f"load={load}") for load in loaded(spark, path).values()]
    return spark.read.option("basePath", root).parquet(*folders).drop("load").withColumn("event_date", F.col("event_date").cast("date"))
