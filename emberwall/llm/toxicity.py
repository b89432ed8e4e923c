"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.llm.ngrams import characters, codes
from emberwall.sources.tables import stored

SIZES = (4, 5, 6)
#: Most labelled texts that a model is fitted on; they are picked by the hash of their key.
SAMPLE = 12_000
#: Standard errors by which a log-count ratio must differ from 0 to count as more than chance.
TELLING = 3.0
#: Bits of the table that rules most n-grams out before the exact search.
SIEVE = 20


@dataclass(frozen=True)
class Model:
    """Sorted n-gram codes with their weights; a text's score is the logistic of the sum over those it contains."""
    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _distinct(text: str) -> np.ndarray:
    chars = characters(text)
    return np.unique(np.concatenate([codes(chars, size) for size in SIZES]))


def _present(text: str, grams: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Places in `grams` (sorted) of those that the whole text contains."""
    chars, found = characters(text), []
    for size in SIZES:
        own = codes(chars, size)
        own = own[sieve[own >> np.uint64(64 - SIEVE)]]
        at = np.searchsorted(grams, own)
        found.append(at[grams[np.minimum(at, len(grams) - 1)] == own])
    return np.unique(np.concatenate(found))


def _sieve(grams: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << SIEVE, bool)
    table[grams >> np.uint64(64 - SIEVE)] = True
    return table


def _ratios(sample: DataFrame) -> list[tuple[int, float]]:
    """(code, log-count ratio) of the telling n-grams: how much likelier a labelled text contains them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                each = [_distinct(t) for t in part.column(0).to_pylist()]
                marks = np.repeat(np.asarray(part.column(1)), [len(x) for x in each])
                grams, own = np.unique(np.concatenate(each), return_inverse=True)
                ones = np.bincount(own, marks, len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(ones), pa.array(np.bincount(own, minlength=len(grams)) - ones)],
                                                 names=["gram", "ones", "zeros"])

    ones, rows = sample.agg(F.sum("label"), F.count("*")).first()
    counts = sample.mapInArrow(count, "gram long, ones long, zeros long").groupBy("gram").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    ratio = F.log((F.col("ones") + 1) / (ones + 2)) - F.log((F.col("zeros") + 1) / (rows - ones + 2))
    error = F.sqrt(1 / (F.col("ones") + 1) + 1 / (F.col("zeros") + 1))
    best = counts.select("gram", ratio.alias("ratio")).where(F.abs(ratio / error) >= TELLING)  # of SAMPLE texts
    return [(r["gram"], r["ratio"]) for r in best.collect()]


def fit(spark: SparkSession, texts: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> Model:
    """Fit a model on the texts of at most SAMPLE labelled keys (label 1 or 0; others are left out).

    The keys are picked first, so only their texts leave the scan.

    Every n-gram that is telling enough becomes a feature of the size of its
    log-count ratio, and logistic regression weighs the features. Where the labels
    hold only one class, or nothing tells them apart, every score is the share of 1.
    """
    picked = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("picked"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("picked"), "picked", "label").limit(SAMPLE))
    found = texts.join(F.broadcast(picked), F.col(key) == F.col("picked"))  # SAMPLE rows at most
    sample = stored(spark, found.select(F.coalesce(F.col(text), F.lit("")).alias("text"), "label"), "toxicity_sample")
    ones, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    share = math.log((ones + 0.5) / (rows - ones + 0.5))
    ratios = sorted(_ratios(sample.repartition(spark.sparkContext.defaultParallelism)), key=lambda x: x[0] % 2 ** 64) if 0 < ones < rows else []
    if not ratios:
        return Model(np.zeros(0, np.uint64), np.zeros(0), share)
    grams, scale = np.array([g for g, _ in ratios], np.int64).view(np.uint64), [r for _, r in ratios]
    sieve = _sieve(grams)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):  # a text may hold thousands of them
                part = batch.slice(i, 64)
                found = [_present(t, grams, sieve).astype(str).tolist() for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), part.column(1)], names=["grams", "label"])

    seen = stored(spark, sample.mapInArrow(look, "grams array<string>, label int"), "toxicity_features")
    counted = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(grams))], inputCol="grams", outputCol="present").transform(seen)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="present", outputCol="features").transform(counted)
    line = LogisticRegression(maxIter=50, regParam=0.001, standardization=False).fit(scaled.select("features", "label"))
    return Model(grams, line.coefficients.toArray() * np.array(scale), float(line.intercept))


def add_scores(df: DataFrame, text: str, model: Model, column: str = "score") -> DataFrame:
    """Add the probability of label 1 of every whole text; null and empty texts get the score of no n-grams."""
    grams, weights, intercept = model.grams, model.weights, model.intercept

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sieve = _sieve(grams)
        for batch in texts:
            sums = [weights[_present(t, grams, sieve)].sum() if t and len(grams) else 0.0 for t in batch]
            yield pd.Series(1 / (1 + np.exp(-np.clip(intercept + np.array(sums, float), -500, 500))))

    return df.withColumn(column, score(F.col(text)))
