"""Writers for event, rollup and export tables.

Event tables are partitioned by dataset and event date. Before writing, rows
are rebalanced on the partition columns (AQE splits hot partitions such as one
day of traffic into evenly sized tasks) so a skewed dataset neither lands in
one task nor sprays small files from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.functions.times import utc_date
from emberwall.sources.tables import run_dir


def _rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    return df.hint("rebalance", *cols)


def write_events(spark: SparkSession, df: DataFrame, job: str, date_col: str = "event_time",
                 path: str | None = None) -> DataFrame:
    """Write events partitioned by dataset and UTC event date; return the stored table.

    Rows without a usable time go to the NULL date partition, so nothing is
    dropped. Reading the stored table back cuts the lineage of the job.
    """
    path = path or run_dir(spark, job)
    out = df.select("*", utc_date(F.col(date_col)).alias("event_date"))
    schema = out.schema
    _rebalanced(out, "dataset", "event_date").write.mode("errorifexists").partitionBy(
        "dataset", "event_date").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*[c for c in df.columns])


def write_partitioned(spark: SparkSession, df: DataFrame, job: str, partition_cols: list[str],
                      path: str | None = None) -> DataFrame:
    """Write a table partitioned by the given columns and return it as stored."""
    path = path or run_dir(spark, job)
    schema = df.schema
    _rebalanced(df, *partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*df.columns)


def export_ndjson(spark: SparkSession, df: DataFrame, job: str, path: str | None = None,
                  exclude: list[str] | None = None) -> str:
    """Write newline-delimited JSON (NULL fields omitted, `exclude` columns left out) and return the folder."""
    path = path or run_dir(spark, job)
    out = df.drop(*(exclude or []))
    out.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
    return path
