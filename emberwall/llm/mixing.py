"""Mixing of domains to target weights, where texts belong to several domains by degrees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.llm.ngrams import characters, codes
from emberwall.sources.tables import stored

#: Most labelled texts that the classifier learns from; they are picked by the hash of their key.
SAMPLE = 8000
#: Characters in an n-gram, and bits of the table that counts them.
GRAM, BITS = 3, 14
#: N-grams of a text that are judged together; a text's membership is the mean over its stretches.
STRETCH = 200
#: Decimals of a membership; texts with the same one are fitted as one row.
ROUNDED = 3
#: A fit ends when every domain is this near its target, and fails when so many steps in a row bring them no nearer.
NEAR, PATIENCE = 0.001, 10


@dataclass(frozen=True)
class Domains:
    """Domain names with the log-probability of every n-gram bucket in each, and their log shares."""
    names: list[str]
    grams: np.ndarray
    shares: np.ndarray


def _buckets(text: str) -> np.ndarray:
    return (codes(characters(text), GRAM) >> np.uint64(64 - BITS)).astype(np.int64)


def learn_domains(texts: DataFrame, labelled: DataFrame, key: str, text: str, domain: str) -> Domains:
    """Naive Bayes over character n-grams, from the texts of at most SAMPLE keys labelled with a domain."""
    picked = (labelled.where(F.col(domain).isNotNull()).select(F.col(key).alias("picked"), F.col(domain).cast("string").alias("domain"))
              .orderBy(F.xxhash64("picked"), "picked", "domain").limit(SAMPLE))
    sample = (texts.where(F.col(text).isNotNull()).select(F.col(key).alias("own_key"), F.col(text).alias("text"))
              .join(F.broadcast(picked), F.col("own_key") == F.col("picked")).select("domain", "text"))  # SAMPLE rows at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.DataFrame({"domain": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for name, group in texts.groupby("domain"):
                seen = np.zeros(1 << BITS, np.int64)
                for t in group["text"]:
                    seen += np.bincount(_buckets(t), minlength=1 << BITS)
                at = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(seen[at])], names=["domain", "bucket", "n"])

    rows = (sample.repartition(sample.sparkSession.sparkContext.defaultParallelism).mapInArrow(count, "domain string, bucket int, n long")
            .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["domain"].unique())
    counts = np.ones((len(names), 1 << BITS))
    for i, name in enumerate(names):
        own = rows[rows["domain"] == name]
        counts[i, own["bucket"]] += own["n"]
    total = counts.sum(axis=1, keepdims=True)
    return Domains(names, np.log(counts / total), np.log(total.ravel() / total.sum()))


def add_membership(df: DataFrame, text: str, domains: Domains, column: str = "membership") -> DataFrame:
    """Add the probability of each domain (array<double>, in the order of domains.names) of every whole text.

    Each stretch of a text is judged by itself and the text gets the mean, so one
    in two languages belongs to both. Null and empty texts get the domains' shares.
    """
    grams, shares = np.ascontiguousarray(domains.grams.T), domains.shares

    @F.pandas_udf("array<double>")
    def judge(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> np.ndarray:
            own = _buckets(t or "")
            likely = np.add.reduceat(grams[own], np.arange(0, len(own), STRETCH)) + shares if len(own) else shares[None, :]
            odds = np.exp(likely - likely.max(axis=1, keepdims=True))
            return (odds / odds.sum(axis=1, keepdims=True)).mean(axis=0)
        return pd.Series([one(t).round(ROUNDED) for t in texts])

    return df.withColumn(column, judge(F.col(text)) if domains.names else F.array().cast("array<double>"))


def rate(steps: list[list[float]], least: float, membership: str = "membership") -> Column:
    """The document's rate after the given steps: each moves it along its membership and stops at `least`."""
    start = F.lit(max(1.0, least))
    if not steps:
        return start
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    dot = lambda step: F.aggregate(F.zip_with(F.col(membership), step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(moves, start, lambda r, step: F.greatest(r + dot(step), F.lit(float(least))))


def fit_rates(spark: SparkSession, df: DataFrame, tokens: str, membership: str, names: list[str], weights: dict[str, float], least: float = 0.0) -> list[list[float]]:
    """Steps that give every document the rate at which domain totals meet their target weights.

    Least squares over the documents' rates by projected gradient: the expected
    tokens of a domain are the sum of rate, tokens and membership over all
    documents. A document's gradient depends on its membership only, so a step is
    one small vector; documents are first summed by membership, and each step costs
    one pass over those sums. What domains miss is weighed by the inverse of their
    Gram matrix, so that rare ones are as fast as common ones. With `least` at 1 the
    total grows until no document has to go, else it stays. A domain without text, or
    without a weight, is left out of the targets. Targets that no rates meet are an
    error.
    """
    part = lambda i: F.col(membership)[i] * F.col(tokens)
    size = range(len(names))
    if not names:
        return []
    df = stored(spark, df.groupBy(membership).agg(F.sum(tokens).alias(tokens)), "memberships")
    sums = df.agg(*[F.coalesce(F.sum(part(i)), F.lit(0.0)) for i in size],
                  *[F.coalesce(F.sum(part(i) * F.col(membership)[j]), F.lit(0.0)) for i in size for j in size]).first()
    have, gram = np.array(sums[: len(names)]), np.array(sums[len(names):]).reshape(len(names), -1)
    want = np.array([max(0.0, weights.get(n, 0.0)) for n in names]) * (have > 0)
    if not want.any():
        return []
    want = want / want.sum()
    aimed = want > 0
    total, inverse = have[aimed].sum(), np.linalg.pinv(gram[np.ix_(aimed, aimed)], hermitian=True)
    steps: list[list[float]] = []
    nearest, idle = np.inf, 0
    while True:
        if least >= 1:
            total = (have[aimed] / want[aimed]).max()
        missing = (want * total - have)[aimed]
        off = np.abs(missing / (want[aimed] * total)).max()
        if off <= NEAR:
            return steps
        nearest, idle = (off, 0) if off < nearest - NEAR / 1000 else (nearest, idle + 1)
        if idle == PATIENCE:
            shares = dict(zip(np.array(names)[aimed].tolist(), (have[aimed] / have[aimed].sum()).round(4).tolist()))
            raise ValueError(f"no rates found that give domains their weights; after {len(steps)} steps their shares are {shares}")
        step = np.zeros(len(names))
        step[aimed] = inverse @ missing
        steps.append(step.tolist())
        own = rate(steps, least, membership)
        have = np.array(df.withColumn("own_rate", own).agg(*[F.sum(part(i) * F.col("own_rate")) for i in size]).first())


def copies(key: str, rate: str) -> Column:
    """How often a document is taken: the rate's whole part, and once more as often as its fraction says, by the key's hash."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), F.col(key)), 11) / F.lit(2.0 ** 53)
    return F.floor(F.col(rate) + chance).cast("int")
