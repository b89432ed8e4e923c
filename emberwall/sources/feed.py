"""Event tables that follow a folder of raw files: only files that are new are parsed, and stored events are never rewritten."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from emberwall.sources.tables import wide_rows

#: Files count as new whatever their age, so late deliveries are taken too.
ANY_AGE = "36500d"


def landed_files(spark: SparkSession, raw_path: str) -> list[tuple[int, str, int]]:
    """Modification time, path and size of a feed's files, oldest first: one small entry per file on the driver."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(raw_path)
    listed, found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True), []
    while listed.hasNext():
        file = listed.next()
        if not file.getPath().getName().startswith(("_", ".")):
            found.append((file.getModificationTime(), file.getPath().toString(), file.getLen()))
    return sorted(found)


def feed_id(files: list[tuple[int, str, int]]) -> str:
    """Identity of a feed: its oldest file, which stays the same while files are added."""
    return hashlib.sha1(repr(files[:1]).encode()).hexdigest()[:20]


def _mark(spark: SparkSession, table: str, files: list[tuple[int, str, int]]) -> tuple[JavaObject, JavaObject]:
    """The file that says that a table holds all of these landed files, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/followed/{hashlib.sha1(repr(files).encode()).hexdigest()}")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def holds_all(spark: SparkSession, table: str, files: list[tuple[int, str, int]]) -> bool:
    """Whether the event table holds all of these landed files already."""
    path, system = _mark(spark, table, files)
    return system.exists(path)


def append_new_files(spark: SparkSession, raw_path: str, table: str, parse: Callable[[DataFrame], DataFrame], partitions: list[str],
                     tasks: int | None = None, order: str = "received_at", files: list[tuple[int, str, int]] | None = None) -> DataFrame:
    """Parse the raw Parquet files that the event table doesn't hold yet, append their events, and return the whole table.

    Spark's file stream keeps track of the files, in <table>/checkpoint, and the file
    sink commits whole batches, so a run that was cut off is finished by the next one
    and nothing is lost or stored twice. Landed files must not change. One process
    appends to a table at a time. With `tasks`, lines are first dealt to so many tasks
    by `order`; otherwise each part of a file is parsed where it is read. An empty file
    in <table>/followed, named after all landed files (`files`, if listed before), says
    that none of them is new, which saves starting the stream.
    """
    followed, system = _mark(spark, table, files or landed_files(spark, raw_path))
    if not system.exists(followed):
        # as a pattern, the path may be a file or a folder
        pattern = f"{raw_path[:-1]}[{raw_path[-1]}]"
        raw = spark.readStream.schema(spark.read.parquet(raw_path).schema).option("maxFileAge", ANY_AGE).parquet(pattern)
        events = parse(raw.repartitionByRange(tasks, order) if tasks else raw)
        with wide_rows(spark):
            query = (events.writeStream.format("parquet").partitionBy(*partitions).option("path", f"{table}/events")
                     .option("checkpointLocation", f"{table}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        system.create(followed).close()
    return spark.read.parquet(f"{table}/events")
