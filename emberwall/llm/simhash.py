"""SimHash near-duplicates, found through Golay codewords near segments of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.operators.graph import connected_components
from emberwall.sources.tables import stored

SHINGLE = 4
DISTANCE = 4
SEED = 42

#: Generator polynomial of the binary Golay code: 23 bits, 12 of them free, any two codewords 7 or more apart.
GOLAY = 0b101011100011
#: The fingerprint's three segments as (lowest bit, bits).
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Hashes whose bits are counted at once; bounds memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text in UTF-8: bit by bit the majority of its shingles' hashes.

    A to Z are lowered, words are what ASCII white space separates, repeats count.
    A text with fewer words than a shingle is hashed whole; one without words gives 0.
    """
    from xxhash import xxh64_intdigest as digest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + CHUNK], ends[i:i + CHUNK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def add_fingerprints(df: DataFrame, key: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """(key, fingerprint as a signed long) of every whole text; a null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=[key, "fingerprint"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, F.col(text).cast("binary")).mapInArrow(hashed, f"`{key}` {kind}, fingerprint long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    rest = values.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = rest ^ ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def nearby_codewords() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome, the flips that lead to the codewords which stand for a vector, and how many there are.

    A vector within 2 bits of a codeword has that one; any other lies 3 bits from
    one codeword and 4 bits from five more, and has all six. Two vectors that
    differ in at most 2 bits then always share a codeword.
    """
    flips = np.array([sum(1 << i for i in c) for k in range(5) for c in combinations(range(23), k)], np.int64)
    by: dict[int, list[int]] = {}
    for flip, syndrome in zip(flips.tolist(), _syndromes(flips).tolist()):
        by.setdefault(syndrome, []).append(flip)
    table, sizes = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for syndrome, found in by.items():
        found = found[:1] if found[0].bit_count() <= 2 else found
        table[syndrome, : len(found)], sizes[syndrome] = found, len(found)
    return table, sizes


def codeword_keys(prints: np.ndarray, nearby: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of the fingerprints (unsigned).

    Of three segments, at most one can hold more than 2 of 4 differing bits, so
    two fingerprints within 4 bits agree on a codeword in at least two segments.
    A key is a pair of segments with one codeword index of each. `nearby` comes
    from nearby_codewords().
    """
    table, sizes = nearby
    near = []
    for low, width in SEGMENTS:
        part = (prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
        syndrome = _syndromes(part)
        near.append((((part[:, None] ^ table[syndrome]) >> 11), np.arange(6) < sizes[syndrome][:, None]))
    rows, keys = [], []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        (a, has_a), (b, has_b) = near[i], near[j]
        row, x, y = np.nonzero(has_a[:, :, None] & has_b[:, None, :])
        rows.append(row)
        keys.append((pair << 24) | (a[row, x] << 12) | b[row, y])
    return np.concatenate(rows), np.concatenate(keys)


def _links(keys: np.ndarray, prints: np.ndarray, distance: int, joined: "Forest") -> None:
    """Join fingerprints within `distance` bits that share a key; rows are sorted by key."""
    step, rows = 1, np.arange(len(keys) - 1)
    while len(rows := rows[(rows + step < len(keys))]) and len(rows := rows[keys[rows] == keys[rows + step]]):
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        joined.link(prints[close].tolist(), prints[close + step].tolist())
        step += 1


class Forest:
    """Links of one task that joined two groups not joined before: no more than it has fingerprints."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.found: list[tuple[int, int]] = []

    def _root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def link(self, a: list[int], b: list[int]) -> None:
        for x, y in zip(a, b):
            if (rx := self._root(x)) != (ry := self._root(y)):
                self.parent[rx] = ry
                self.found.append((x, y))


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `distance` bits (4 at most).

    Every fingerprint is dealt to its codeword keys and compared, by bit distance,
    with those that share a key. A group's links are thinned to a spanning forest
    where they are found, so a group of many near copies gives about as many rows
    as it has fingerprints, and connects what all its pairs would connect.
    """
    if distance > 4:
        raise ValueError("codeword keys find pairs of up to 4 differing bits")

    nearby = nearby_codewords()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch.column(0)).view(np.uint64)
            for i in range(0, len(own), 4096):
                rows, keys = codeword_keys(part := own[i:i + 4096], nearby)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[rows].view(np.int64))], names=["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, keys, prints = Forest(), np.zeros(0, np.int32), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, np.asarray(batch.column(0))))
            prints = np.concatenate((prints, np.asarray(batch.column(1)).view(np.uint64)))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            _links(keys[:whole], prints[:whole], distance, forest)
            keys, prints = keys[whole:], prints[whole:]
        _links(keys, prints, distance, forest)
        found = np.array(forest.found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    keyed = prints.select("fingerprint").distinct().mapInArrow(deal, "key int, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, df: DataFrame, key: str, text: str, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id) for every row; component_id is the smallest key reachable.

    Texts are linked when their fingerprints differ in `distance` bits or fewer, and
    links chain. Equal fingerprints are one node, so exact copies cost nothing beyond
    their own rows. Texts without words have fingerprint 0 and are linked like others.
    """
    prints = stored(spark, add_fingerprints(df, key, text, shingle), "simhash")
    groups = connected_components(spark, fingerprint_links(prints, distance), "a", "b")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    labelled = (firsts.join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select(F.col("fingerprint").alias("named_print"), "component_id")
    return (prints.join(named, F.col("fingerprint") == F.col("named_print")).select(key, "fingerprint", "component_id"))
