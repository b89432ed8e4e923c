"""Table access and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LOG_TABLES = ["fgt_log", "panos_log", "appliance_log"]
LOOKUP_TABLES = ["ip_protocols", "port_categories", "waf_signatures", "geo_blocks", "domain_suffixes",
                 "asset_ranges", "field_types"]


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, by name.

    Raw log tables stored as a few large row groups would give fewer scan
    tasks than the cluster has cores; those are spread round-robin once so the
    per-line parsing runs on every core. Large inputs already have more splits
    than cores and are read as they are.
    """
    df = spark.read.parquet(table_path(table_dir, name))
    if name in LOG_TABLES:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints.

    Taken from spark.checkpoint.dir (or the context's checkpoint directory).
    Only a local-mode session without either gets a fresh private folder, so a
    cluster never writes to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="emberwall-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


# The JVM only interprets methods of more than 8000 bytes, and parsing a line into its columns makes longer
# ones unless Spark splits them. With a writer for each partition, tasks need not sort, and spill, whole rows.
_WIDE_ROWS = {"spark.sql.codegen.hugeMethodLimit": "8000", "spark.sql.maxConcurrentOutputFileWriters": "40"}


@contextmanager
def wide_rows(spark: SparkSession, more: dict[str, str] | None = None) -> Iterator[None]:
    """Queries that start inside are run in the way that suits parsing and storing log lines with all their columns, and with `more` settings."""
    settings = _WIDE_ROWS | (more or {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "emberwall", job, uuid.uuid4().hex)


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result once under the shared folder and read it back.

    Later steps then reuse it instead of deriving it again, with Parquet column
    pruning, and a lost executor costs a re-read only.
    """
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared folder; return that folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def read_logs(spark: SparkSession, path: str, product: str | None = None, streaming: bool = False,
              fmt: str = "parquet") -> DataFrame:
    """Raw log lines as (raw, received_at, peer_ip[, listener]) from landed files, batch or streaming.

    Parquet and JSON inputs keep their columns; plain text files give one line
    per row with the file's arrival as NULL receive time. `product` stamps the
    listener column for appliance feeds.
    """
    from pyspark.sql import functions as F

    if fmt == "text":
        reader = spark.readStream if streaming else spark.read
        df = reader.text(path).select(F.col("value").alias("raw"), F.lit(None).cast("timestamp").alias("received_at"),
                                      F.lit(None).cast("string").alias("peer_ip"))
    else:
        schema = spark.read.format(fmt).load(path).schema
        df = (spark.readStream.schema(schema).format(fmt).load(path) if streaming
              else spark.read.format(fmt).load(path))
    if product is not None:
        df = df.withColumn("listener", F.lit(product))
    return df


def read_lookup(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> DataFrame:
    """A typed lookup table from CSV (header row, quoted fields with commas) or Parquet."""
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "PERMISSIVE").csv(path)
    return spark.read.schema(schema).format(fmt).load(path)
