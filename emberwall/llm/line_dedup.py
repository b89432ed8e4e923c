"""Line-level deduplication: winnowed line hashes find the runs of lines that an earlier text holds already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from emberwall.sources.tables import stored

#: Besides line feeds and sentences, words of so many bytes end a line. So a passage is cut
#: alike wherever it stands, into lines of four or five words.
ENDING_WORDS = (5, 8)
#: Hashes of three lines, in a row, of which the smallest is a fingerprint.
WINDOW = 3
#: Fewest words of a repeated run that is deleted.
LEAST_WORDS = 20
#: An odd number, whose powers weigh the bytes of a line; its inverse takes the weight of a line's place away again.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE, FEED = 32, 10


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))))


class Lines:
    """Where the lines of a UTF-8 text begin (`starts`, with its end), and a hash of each without a space before and line feeds after it."""

    def __init__(self, data: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> None:
        self.spaces = np.flatnonzero(data == SPACE)
        feeds = np.flatnonzero(data == FEED) + 1
        stops = self.spaces[np.isin(data[self.spaces - 1], (33, 46, 63))]  # ! . ?
        words = self.spaces[1:][np.isin(np.diff(self.spaces) - 1, ENDING_WORDS)]
        self.starts = np.unique(np.concatenate(([0], feeds, stops, words, [len(data)])))
        begin, end = self.starts[:-1], self.starts[1:]
        begin = begin + (data[begin] == SPACE)
        end = np.maximum(end - (data[end - 1] == FEED), begin)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:len(data)])))
        hashes = (sums[end] - sums[begin]) * inverses[begin]
        self.hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(BASE)

    def words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words from line a to line b, counted by the spaces between them."""
        return np.searchsorted(self.spaces, self.starts[b + 1]) - np.searchsorted(self.spaces, self.starts[a] + 1) + 1

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """The smallest hash of three lines in every WINDOW of them in a row, and the first line's place.

        So two texts that share WINDOW + 2 lines in a row share a fingerprint there. In
        texts of one or two lines, each line stands by itself.
        """
        own = self.hashes
        threes = own if len(own) < 3 else own[:-2] * np.uint64(9) + own[1:-1] * np.uint64(3) + own[2:]
        windows = np.lib.stride_tricks.sliding_window_view(threes, min(WINDOW, len(threes)))
        places = np.unique(np.arange(len(windows)) + windows.argmin(1))
        return threes[places].view(np.int64), places


class Splitter:
    """Splits texts to lines, with the powers that their hashes need at hand."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def lines(self, text: bytes) -> Lines:
        if len(text) >= len(self.powers):
            self.powers, self.inverses = (_powers(base, 2 * len(text) + 1024) for base in (BASE, INVERSE))
        return Lines(np.frombuffer(text, np.uint8), self.powers, self.inverses)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text the upper halves of its line hashes, and its fingerprints with their places."""
    splitter = Splitter()
    for batch in batches:
        for i in range(0, batch.num_rows, 1024):
            part = batch.slice(i, 1024)
            found = [splitter.lines(t) for t in part.column(1).cast(pa.binary()).to_pylist()]
            prints, places = zip(*(x.fingerprints() for x in found))
            lists = [[(x.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in found], prints, [p.astype(np.int32) for p in places]]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, lists)], names=["key", "lines", "prints", "places"])


def matches(spark: SparkSession, df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, held): for each text the earlier ones that share a fingerprint, as their line hashes beside its own.

    Texts go by their key, lines by their place. Every fingerprint is joined to its
    first occurrence only, so one that a third of all texts share costs a row for each
    and no pairs of texts.
    """
    usable = df.where((F.btrim(text, F.lit(" \t\r\n")) != "") & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([StructField("key", usable.schema["key"].dataType), StructField("lines", ArrayType(IntegerType())),
                         StructField("prints", ArrayType(LongType())), StructField("places", ArrayType(IntegerType()))])
    lines = stored(spark, usable.mapInArrow(_hash_lines, schema), "line_hashes")
    zipped = F.inline(F.arrays_zip(F.col("prints").alias("hash"), F.col("places").alias("place")))
    prints = lines.select("key", zipped).repartition("hash")  # dealt out once for both uses
    firsts = (prints.groupBy("hash").agg(F.min(F.struct("key", "place")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("hash", "first"))
    again = prints.join(firsts, "hash").where((F.col("key") != F.col("first.key")) | (F.col("place") != F.col("first.place")))
    beside = again.select("key", F.col("first.key").alias("held_key"), (F.col("first.place") - F.col("place")).alias("shift")).distinct()
    held = beside.join(lines.select(F.col("key").alias("held_key"), "lines"), "held_key")
    return held.groupBy("key").agg(F.collect_list(F.struct("shift", "lines")).alias("held"))


def _runs(own: Lines, shift: int, other: np.ndarray, least_words: int) -> np.ndarray:
    """First and last line of every stretch, of enough words, that also stands in a row in the other text, `shift` lines further on."""
    at = max(0, -shift)
    lines = (own.hashes[at:] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    other = other[at + shift:][:len(lines)]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], lines[:len(other)] == other, [False]))))
    runs = edges.reshape(-1, 2) + at - [0, 1]
    return runs[own.words(runs[:, 0], runs[:, 1]) >= least_words]


def remove_repeated_lines(spark: SparkSession, df: DataFrame, key: str, text: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """The table with runs of `least_words` words or more, which an earlier text or place holds in a row, deleted.

    Every match of fingerprints is extended both ways as far as the two texts agree,
    by 32 bits of each further line's hash. The first occurrence stays, and so do rows:
    a text that is an exact copy becomes empty. What remains of a text keeps its
    characters and order. Adds deleted_lines (long). Rows with equal keys count as one
    text; rows without a key or text stay as they are.
    """
    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("deleted", LongType())]))
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        splitter = Splitter()
        for texts, helds in batches:
            left, deleted = [], []
            for body, held in zip(texts.cast(pa.binary()), helds):
                data, gone = body.as_py(), 0
                if data is not None and held.is_valid:
                    own, shifts, others = splitter.lines(data), *held.values.flatten()
                    runs = [_runs(own, s, o.values.to_numpy(), least_words) for s, o in zip(shifts.to_pylist(), others)]
                    marks = np.zeros(len(own.starts), np.int64)
                    for run in runs:
                        np.add.at(marks, run[:, 0], 1)
                        np.add.at(marks, run[:, 1] + 1, -1)
                    kept = marks.cumsum()[:-1] == 0
                    gone = int(np.count_nonzero(~kept))
                    if gone:
                        data = np.frombuffer(data, np.uint8)[np.repeat(kept, np.diff(own.starts))].tobytes()
                left.append(data)
                deleted.append(gone)
            yield pa.StructArray.from_arrays([pa.array(left, pa.binary()).cast(pa.string()), pa.array(deleted, pa.int64())], ["text", "deleted"])

    found = matches(spark, df, key, text).select(F.col("key").alias("held_key"), F.col("held").alias("held_beside"))
    joined = df.join(found, F.col(key) == F.col("held_key"), "left")
    # texts without a match stay out of Python
    edited = joined.withColumn("left_text", cut(F.when(F.col("held_beside").isNotNull(), F.col(text)), F.col("held_beside")))
    return (edited.withColumns({text: F.coalesce("left_text.text", text), "deleted_lines": F.coalesce("left_text.deleted", F.lit(0).cast("long"))})
            .drop("left_text", "held_key", "held_beside"))
