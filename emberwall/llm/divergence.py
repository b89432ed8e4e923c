"""How much the sources of a language differ in their words, and by which words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwall.sources.tables import stored

#: Letters, small A to Z, and every byte of other characters; the rest separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Terms that a task counts before it hands them on.
HELD = 400_000
#: Terms in a block of the indicator matrix, and columns that are multiplied with as many others at once.
BLOCK, COLUMNS = 256, 2048
#: The whole that shares are parts of, and what is added to every count before.
WHOLE, ADDED = 1_000_000_000, 5


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms by language and source, and documents that hold them."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            n = len(own)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, n), pa.repeat(source, n), pa.array(own, pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64()),
                pa.array(map(docs[lang, source].__getitem__, own), pa.int64())], names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            langs, sources, texts = batch.slice(i, 256).columns
            for group, text in zip(zip(langs.to_pylist(), sources.to_pylist()), texts.cast(pa.binary()).to_pylist()):
                terms = text.translate(LETTERS).split()
                counts[group].update(terms)
                docs[group].update(set(terms))
            if sum(map(len, counts.values())) >= HELD:
                yield from hand_on()
    yield from hand_on()


def kept_terms(df: DataFrame, least_docs: int) -> DataFrame:
    """Per language and term in at least so many of its documents: occurrences, in all (n) and by source (counts)."""
    counted = df.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    summed = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # a row holds a number for each source at most
    return (summed.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(WHOLE * (n + ADDED) / (total + ADDED * terms)), exactly; null where there are no terms."""
    wide = lambda c: F.col(c).cast("decimal(28,0)") if isinstance(c, str) else c.cast("decimal(28,0)")
    return 1 + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (wide(n) + ADDED), F.nullif(wide(total) + ADDED * wide(terms), F.lit(0)))


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """Sums over a block's terms of how far the shares of every two sources lie apart.

    A column of the indicator matrix is a source and a number of occurrences, a row is
    a term. The matrix times its transpose counts, for every two columns, the terms that
    have both numbers; each count is priced once by the difference of the two shares.
    Counts stay under 2^24, so single precision is exact.
    """
    levels = block[["source", "n", "share"]].drop_duplicates(["source", "n"]).sort_values(["source", "n"], ignore_index=True)
    sources = levels["source"].drop_duplicates()
    first = np.append(sources.index, len(levels))  # each source's columns begin with those for no occurrence
    terms = block[block["term"].notna()].merge(levels.reset_index(names="column"), on=["source", "n"])
    row, names = pd.factorize(terms["term"])
    column = np.tile(first[:-1], (len(names), 1))
    column[row, np.searchsorted(first, terms["column"], "right") - 1] = terms["column"]
    shares, values = levels["share"].to_numpy(np.int64), np.zeros((len(sources), len(sources)), np.int64)
    slabs, start = [], 0
    for g in range(1, len(first)):
        if g == len(first) - 1 or first[g + 1] - first[start] > COLUMNS:
            slabs.append((start, g))
            start = g

    def indicators(a: int, b: int) -> np.ndarray:
        ones = np.zeros((len(names), first[b] - first[a]), np.float32)
        ones[np.arange(len(names))[:, None], column[:, a:b] - first[a]] = 1
        return ones

    for a, b in slabs:
        left = indicators(a, b).T
        for c, d in slabs:
            joint = (left @ indicators(c, d)).astype(np.int64)
            joint *= np.abs(shares[first[a]:first[b], None] - shares[None, first[c]:first[d]])
            values[a:b, c:d] = np.add.reduceat(np.add.reduceat(joint, first[a:b] - first[a], 0), first[c:d] - first[c], 1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    named = sources.to_numpy()
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": named[one], "item": named[other], "value": values[one, other]})


def audit(spark: SparkSession, df: DataFrame, text: str, lang: str, source: str, least_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Terms are runs of letters, those in at least `least_docs` documents of the
    language. A source's share of a term is its occurrences plus ADDED, of all of them,
    in parts of WHOLE. Part "pair" ranks every other source by the sum of differences
    between shares; part "term" has the `top` terms whose share exceeds that in the whole
    language most, and by how much. Ties go by item. Nulls count as empty strings, and
    sources without terms are compared too. All numbers are exact.
    """
    docs = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    kept = stored(spark, kept_terms(docs, least_docs), "audit_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    found = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    nothing = {"total": 0, "terms": 0, "lang_total": 0}
    groups = stored(spark, docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(nothing), "audit_groups")

    priced = found.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))
    blocks = F.ceil(F.col("terms") / BLOCK)
    # every block also gets each source's share of a term that it lacks
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0)))).alias("block"), "source", F.lit(None).cast("string").alias("term"),
                           F.lit(0).cast("long").alias("n"), F.coalesce(share(F.lit(0), "total", "terms"), F.lit(0)).alias("share"))
    present = priced.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "n", "share")
    apart = absent.unionByName(present).groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    more = priced.select("lang", "source", F.col("term").alias("item"), (F.col("share") - share("lang_n", "lang_total", "terms")).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")]
    return pairs.select(columns("pair")).unionByName(more.select(columns("term")).where(F.col("rank") <= top))
