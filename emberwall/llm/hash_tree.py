"""Sharding by a hierarchical weighted hash tree: region, then rack, then shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwall.llm.columns import bound

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Rows of one shard are numbered in this many hash blocks, each ordered by one task.
SLOT_BLOCKS = 4096


def even_tree(shards: int, regions: int = 3, racks: int = 2) -> Tree:
    """Shards 0 to shards - 1, all of weight 1, dealt over the racks of every region in turn."""
    tree: Tree = {f"region-{r}": {f"rack-{k}": {} for k in range(racks)} for r in range(regions)}
    for shard in range(shards):
        place = shard % (regions * racks)
        tree[f"region-{place % regions}"][f"rack-{place // regions}"][shard] = 1.0
    return tree


def with_own_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree plus one shard in a region of its own.

    All other weights stay as they are, so the only draw that can turn out
    differently is the one between regions, and only in favour of the new one:
    rows move into the new shard and nowhere else.
    """
    return {**tree, f"region-of-{shard}": {"rack-0": {shard: weight}}}


def _weight(node) -> float:
    return float(node) if not isinstance(node, dict) else sum(map(_weight, node.values()))


def _draw(key: Column, children: list[tuple[str, float]]) -> Column:
    """Position of the child that wins the key's draw; a child wins in proportion to its weight.

    Every child draws an exponential time from the hash of key and child name, at
    a rate equal to its weight, and the earliest wins. A child's draw depends on
    nothing but its own name and weight, so changing one weight moves rows only
    from or to that child.
    """
    def time(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return -F.log(uniform) / F.lit(weight)

    return F.array_min(F.array(*[F.struct(time(name, weight).alias("t"), F.lit(i).alias("i"))
                                 for i, (name, weight) in enumerate(children)]))["i"]


def assign_shards(df: DataFrame, key: str, tree: Tree, column: str = "shard") -> DataFrame:
    """Add the shard that each row's key descends to; every other column stays.

    The same key and tree always give the same shard, whatever else the table
    holds; rows without a key share one shard. Subtrees of weight 0 get no rows.
    """
    def descend(node: dict, path: str) -> Column:
        children = [(f"{path}/{name}", name, child) for name, child in node.items() if _weight(child) > 0]
        below = [descend(child, name) if isinstance(child, dict) else F.lit(shard) for name, shard, child in children]
        if len(below) == 1:
            return below[0]
        return bound(_draw(F.col(key), [(name, _weight(child)) for name, _, child in children]), lambda won: _branch(won, below))

    return df.withColumn(column, descend(tree, "").cast("int"))


def _branch(won: Column, below: list[Column]) -> Column:
    """The outcome below the winning child; only that branch is evaluated."""
    choice = F.when(won == 0, below[0])
    for i, outcome in enumerate(below[1:], 1):
        choice = choice.when(won == i, outcome)
    return choice


def number_slots(df: DataFrame, key: str, shard: str = "shard", column: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard may hold a large part of the corpus, so no task sees a whole one:
    rows are counted by hash block of their key, running totals over at most
    SLOT_BLOCKS counts a shard give each block its first number, and every block
    is ordered on its own. That table of counts is bounded by the number of
    shards, so it is broadcast.
    """
    blocked = df.withColumn("slot_block", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BLOCKS)).cast("int"))
    counts = blocked.groupBy(shard, "slot_block").count()
    before = Window.partitionBy(shard).orderBy("slot_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(F.col(shard).alias("counted_shard"), F.col("slot_block").alias("counted_block"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot_first"))
    inside = F.row_number().over(Window.partitionBy(shard, "slot_block").orderBy(key))
    return (blocked.withColumn("slot_inside", inside)
            .join(F.broadcast(firsts), (F.col(shard) == F.col("counted_shard")) & (F.col("slot_block") == F.col("counted_block")))
            .withColumn(column, F.col("slot_first") + F.col("slot_inside") - 1)
            .drop("slot_block", "slot_inside", "slot_first", "counted_shard", "counted_block"))
