"""Packing of tokenised documents into training sequences by a grouping genetic algorithm on islands."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.llm.tokens import REMEMBERED, encoder
from emberwall.sources.tables import stored

#: Pieces that are packed with one another, about.
BLOCK = 8192
ISLANDS = 3
ROUNDS = 2
#: Packings on an island, children of a round, and packings that move on to the next island.
POPULATION, CHILDREN, ELITE = 4, 8, 1


def token_pieces(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False,
                 remembered: int = REMEMBERED) -> DataFrame:
    """Encode whole texts, end each with `end_id`, and cut those over `capacity` ids.

    Per piece: key, piece (from 0), start (ids of its document before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, if asked
    for, the ids. Cuts leave full pieces but for the first, which may be shorter. A
    null or empty text is one piece that holds the end id alone. `remembered` bounds
    the words that a worker keeps between tasks.
    """
    names = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.int64()), 1)]
            if with_ids:
                columns.append(pa.array([x[5].view(np.int32) for x in out], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([x[0] for x in out])), *columns], names=[key, *names])

        for batch in batches:
            out = []
            for row, ids in enumerate(encoder(tokenizer, remembered).encode(batch.column(1), end_id)):
                head = (len(ids) - 1) % capacity + 1
                for piece, (a, b) in enumerate(zip([0, *range(head, len(ids), capacity)], range(head, len(ids) + 1, capacity))):
                    out.append((row, piece, a, b - a, zlib.crc32(ids[a:b]), ids[a:b] if with_ids else None))
                if len(out) >= 4096:
                    yield rows(batch, out)
                    out = []
            if out:
                yield rows(batch, out)

    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return df.select(key, text).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, items: np.ndarray, free: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Put items, the longest first, each into the fullest bin that has room; new bins follow those given.

    `free` is the room in the bins that exist. Returns each item's bin and how many bins there are.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for number, left in enumerate(free.tolist()):
        room[left].append(number)
        mask |= 1 << left
    bins, placed = len(free), np.empty(len(items), np.int32)
    order = np.argsort(-lengths[items], kind="stable")
    for at, size in zip(order.tolist(), lengths[items][order].tolist()):
        fits = mask >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
        else:
            left, number, bins = capacity, bins, bins + 1
        placed[at] = number
        room[left - size].append(number)
        mask |= 1 << (left - size)
    return placed, bins


def _worth(lengths: np.ndarray, plan: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; of as many, those filled less evenly leave more to gain."""
    fill = np.bincount(plan, lengths)
    return len(fill), -float((fill ** 2).sum())


def crossover(lengths: np.ndarray, plan: np.ndarray, other: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of `plan` that takes over well-filled bins of `other` whole.

    Bins of `plan` that hold any of the same items are dissolved, as are a few of
    its emptiest; what they held besides is put back by best fit.
    """
    fill, own = np.bincount(other, lengths), np.bincount(plan, lengths)
    taken = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.3)
    injected = taken[other]
    broken = np.zeros(len(own), bool)
    broken[plan[injected]] = True
    broken[np.argsort(own)[: 1 + len(own) // 50]] = True
    loose, kept = np.flatnonzero(broken[plan] & ~injected), np.flatnonzero(~broken)
    child, number = np.empty(len(plan), np.int32), np.zeros(max(len(own), len(fill)), np.int32)
    number[kept] = np.arange(len(kept))
    stay = ~broken[plan] & ~injected
    child[stay] = number[plan[stay]]
    number[np.flatnonzero(taken)] = len(kept) + np.arange(taken.sum())
    child[injected] = number[other[injected]]
    free = capacity - np.concatenate((own[kept], fill[taken])).astype(np.int64)
    child[loose] = best_fit(lengths, loose, free, capacity)[0]
    return child


def evolve(lengths: np.ndarray, plans: list[np.ndarray], capacity: int, seed: int) -> list[np.ndarray]:
    """One round on an island, from the packings it has; the best comes first.

    It ends early when a packing needs no more bins than the lengths add up to.
    """
    rng, everything = np.random.default_rng(seed), np.arange(len(lengths))
    least = -(-int(lengths.sum()) // capacity)
    ranked = sorted(((_worth(lengths, p), i, p) for i, p in enumerate(plans)), key=lambda x: x[:2])
    while len(ranked) < POPULATION and not (ranked and ranked[0][0][0] <= least):
        blurred = lengths * (1 + 0.1 * len(ranked) * rng.random(len(lengths)))
        order = np.argsort(-blurred, kind="stable")
        plan = best_fit(lengths, everything, np.zeros(0, np.int64), capacity)[0] if not ranked else _first_fit(lengths, order, capacity)
        ranked = sorted([*ranked, (_worth(lengths, plan), len(ranked), plan)], key=lambda x: x[:2])
    for born in range(CHILDREN):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False) if len(ranked) > 1 else (0, 0)
        child = crossover(lengths, ranked[min(a, b)][2], ranked[max(a, b)][2], capacity, rng)
        ranked = sorted([*ranked, (_worth(lengths, child), len(plans) + POPULATION + born, child)], key=lambda x: x[:2])[:POPULATION]
    return [plan for _, _, plan in ranked]


def _first_fit(lengths: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    """Best fit in parts of a given order, so that packings of one island differ."""
    plan, free = np.empty(len(lengths), np.int32), np.zeros(0, np.int64)
    for part in np.array_split(order, 4):
        plan[part], bins = best_fit(lengths, part, free, capacity)
        used = np.concatenate((free, np.full(bins - len(free), capacity, np.int64)))
        free = used - np.bincount(plan[part], lengths[part], bins).astype(np.int64)
    return plan


def pack(spark: SparkSession, pieces: DataFrame, keys: list[str], length: str, capacity: int) -> DataFrame:
    """Add sequence_id and offset to every piece so that sequences hold at most `capacity`, in as few as found.

    Pieces are stored with a number of their own, and dealt by the hash of it and
    their keys into blocks of about BLOCK, so no task holds more, however many pieces
    share a key or have none. A block is packed on several islands; after each round
    every island passes its best packings to the next, and the best of all wins. Only
    numbers and lengths are packed; the other columns are joined back by the number.
    Lengths must lie between 1 and `capacity`. An empty table stays empty. Columns that
    were called sequence_id or offset before are replaced.
    """
    numbered = stored(spark, pieces.withColumn("packed_number", F.monotonically_increasing_id()), "numbered_pieces")
    blocks = max(1, -(-numbered.count() // BLOCK))
    item = F.struct(F.col("packed_number").alias("number"), F.col(length).cast("int").alias("length"))
    dealt = (numbered.select(F.pmod(F.xxhash64("packed_number", *keys), F.lit(blocks)).alias("block"), item.alias("item"))
             .groupBy("block").agg(F.collect_list("item").alias("items")))
    dealt = stored(spark, dealt, "packing_blocks")
    sizes = dealt.select("block", F.col("items.length").alias("lengths"))
    islands = sizes.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).repartition("block", "island")

    def run(number: int):
        def live(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                best = [evolve(np.asarray(r.lengths, np.int64), [np.asarray(p) for p in r.plans], capacity, hash((r.block, r.island, number)) % 2 ** 32)
                        for r in frame.itertuples()]
                yield pd.DataFrame({"block": frame.block, "island": frame.island, "plans": [x[:POPULATION] for x in best],
                                    "bins": [int(x[0].max()) + 1 for x in best]})
        return live

    shape = "block long, island int, plans array<array<int>>, bins int"
    state = stored(spark, islands.withColumn("plans", F.array().cast("array<array<int>>")).mapInPandas(run(0), shape), "packing_round")
    for number in range(1, ROUNDS):
        guests = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.slice("plans", 1, ELITE).alias("guests"))
        met = islands.join(state, ["block", "island"]).join(guests, ["block", "island"]).withColumn("plans", F.concat("guests", "plans"))
        state = stored(spark, met.select("block", "island", "lengths", "plans").mapInPandas(run(number), shape), "packing_round")
    winner = state.groupBy("block").agg(F.min_by(F.col("plans")[0], F.struct("bins", "island")).alias("plan"))

    @F.pandas_udf("array<long>")
    def offsets(lengths: pd.Series, plans: pd.Series) -> pd.Series:
        def place(own: np.ndarray, plan: np.ndarray) -> np.ndarray:
            order = np.argsort(plan, kind="stable")
            before = np.cumsum(own[order]) - own[order]
            first = np.concatenate(([True], np.diff(plan[order]) > 0))
            out = np.empty(len(own), np.int64)
            out[order] = before - np.maximum.accumulate(np.where(first, before, 0))
            return out
        return pd.Series([place(np.asarray(a, np.int64), np.asarray(p)) for a, p in zip(lengths, plans)])

    placed = sizes.join(winner, "block").select("block", "plan", offsets("lengths", "plan").alias("offsets"))
    rows = dealt.join(placed, "block").select("block", F.explode(F.arrays_zip("items", "plan", "offsets")).alias("row"))
    places = rows.select(F.col("row.items.number").alias("packed_number"), (F.shiftleft("block", 32) + F.col("row.plan")).alias("sequence_id"),
                         F.col("row.offsets").alias("offset"))
    return numbered.drop("sequence_id", "offset").join(places, "packed_number").drop("packed_number")
