"""Approximate nearest neighbours by a permutation index: vectors that see the same pivots in the same order are near."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwall.sources.tables import stored

#: Pivots, and how many of the nearest represent a vector.
PIVOTS, PREFIX = 512, 128
#: Share of a block's vectors that are compared exactly, and how many at least.
SHARE, LEAST = 0.15, 1000
#: Vectors and queries that one task holds at a time.
BLOCK, QUERIES = 8192, 4096


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, every component finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def pick_pivots(df: DataFrame, key: str, vector: str, count: int = PIVOTS) -> np.ndarray:
    """Up to `count` distinct directions, from the 4 * count vectors whose keys hash lowest."""
    rows = df.orderBy(F.xxhash64(key), key).select(vector).limit(4 * count).collect()
    found = _unit(np.array([r[0] for r in rows], np.float64).reshape(len(rows), -1)) if rows else np.zeros((0, 0))
    return found[np.sort(np.unique(found.round(9), axis=0, return_index=True)[1])][:count]


def index_vectors(df: DataFrame, key: str, vector: str, pivots: np.ndarray, prefix: int = PREFIX) -> DataFrame:
    """(key, vector, near): `near` lists the vector's nearest pivots, nearest first. Every row is indexed."""
    size = max(1, min(prefix, len(pivots)))

    def order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = np.argsort(-(_unit(np.stack(frame[vector]).astype(np.float64)) @ pivots.T), axis=1, kind="stable")[:, :size]
                yield frame.assign(near=list(near.astype(np.int16)))

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, F.col(vector).cast("array<double>").alias(vector)).mapInPandas(order, f"`{key}` {kind}, `{vector}` array<double>, near array<short>")


class Postings:
    """A block's inverted files: for every pivot the vectors that have it among their nearest, with its rank there."""

    def __init__(self, near: np.ndarray, pivots: int) -> None:
        self.count, self.size = near.shape
        order = np.argsort(near, axis=None, kind="stable")
        self.rows, self.ranks = order // self.size, (order % self.size).astype(np.int32)
        self.starts = np.searchsorted(near.ravel()[order], np.arange(pivots + 1))

    def footrule(self, near: np.ndarray) -> np.ndarray:
        """How far the query's pivots stand from their places in every vector's order; a missing one counts as last.

        Counted from what a vector without any of them has, so it is 0 or less.
        """
        far = np.zeros(self.count, np.int32)
        for rank, pivot in enumerate(near.tolist()):
            part = slice(self.starts[pivot], self.starts[pivot + 1])
            far[self.rows[part]] += np.abs(self.ranks[part] - rank) - (self.size - rank)
        return far


def _search(block: pd.DataFrame, queries: pd.DataFrame, key: str, vector: str, pivots: int, best: int) -> pd.DataFrame:
    """The nearest of one block for each query, by cosine, ties to the smaller key."""
    block = block.sort_values(key)
    keys, vectors = block[key].to_numpy(), np.stack(block[vector])
    _, first, own = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    own = own.ravel()
    members, starts = np.argsort(own, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(own))))
    vectors, norms = vectors[first], np.sqrt((vectors[first] ** 2).sum(axis=1))
    postings = Postings(np.stack(block["near"].to_numpy()[first]), pivots)
    exact = min(len(first), max(LEAST, int(SHARE * len(first))))
    out = []
    for query, q, near in zip(queries["query_id"], queries["asked"], queries["asked_near"]):
        far = postings.footrule(near)
        near_by = np.flatnonzero(far <= np.partition(far, exact - 1)[exact - 1])
        cosine = (vectors[near_by] * q).sum(axis=1) / (norms[near_by] * np.sqrt((q * q).sum()))
        top = near_by[cosine >= np.partition(cosine, -min(best + 1, len(cosine)))[-min(best + 1, len(cosine))]]
        score = (vectors[top] * q).sum(axis=1) / (norms[top] * np.sqrt((q * q).sum()))
        found = [(-s, keys[m]) for s, t in zip(score, top) for m in members[starts[t]:min(starts[t + 1], starts[t] + best + 1)] if keys[m] != query]
        out += [(query, k, -s) for s, k in sorted(found)[:best]]
    return pd.DataFrame(out, columns=["query_id", key, "score"])


def nearest(spark: SparkSession, df: DataFrame, key: str, vector: str, is_query: Column, best: int = 5) -> DataFrame:
    """(query_id, rank, key, score): the `best` nearest rows found for each query, the query itself left out.

    Nearness is the cosine in double precision. All rows are indexed; queries are
    set against all of them block by block, so no task holds more than BLOCK
    vectors and QUERIES queries, about. Within a block the inverted files rank
    vectors by footrule distance, and the first SHARE of the distinct ones are
    compared exactly. Vectors that aren't usable(), or not as long as most, take no
    part; of an empty table nothing is returned.
    """
    rows = df.where(usable(F.col(vector))).select(key, vector, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size(vector) == (common["n"] if common else 0))
    pivots = pick_pivots(rows, key, vector)
    index = stored(spark, index_vectors(rows, key, vector, pivots), "permutation_index")
    queries = index.join(rows.where("is_query").select(key), key, "left_semi")
    blocks, parts = max(1, -(-index.count() // BLOCK)), max(1, -(-queries.count() // QUERIES))
    deal = lambda n, salt: F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.select(key, vector, "near", deal(blocks, 0).alias("block"), every(parts).alias("part"))
    right = queries.select(F.col(key).alias("query_id"), F.col(vector).alias("asked"), F.col("near").alias("asked_near"),
                           deal(parts, 1).alias("asked_part"), every(blocks).alias("asked_block"))
    count, kind = len(pivots), df.schema[key].dataType.simpleString()

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"query_id": [], key: [], "score": []})
        return _search(block, asked, key, vector, count, best)

    found = left.groupBy("block", "part").cogroup(right.groupBy("asked_block", "asked_part")).applyInPandas(search, f"query_id {kind}, `{key}` {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", key, "score")
