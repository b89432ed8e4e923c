"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, table_dir), works on all that the one before
kept, and returns a table that is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.llm import jobs, line_dedup, mixing, packing, simhash, toxicity
from emberwall.llm.columns import free_name
from emberwall.sources.tables import read_table, stored

#: Words that a worker remembers: fewer than in a job of its own, as workers also hold what earlier stages left.
REMEMBERED = 120_000


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the labelled ones, is under one half; one without text gets the score of no words."""
    score = free_name(docs, "toxicity_score")
    scored = toxicity.add_scores(docs, "text", jobs.toxicity_model(spark, table_dir), score)
    return scored.where(F.col(score) < 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document holds; n_chars follows the text."""
    cut = line_dedup.remove_repeated_lines(spark, docs, "doc_id", "text")
    length = F.when(F.col("deleted_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id; rows that share this doc_id all stay."""
    groups = simhash.near_duplicates(spark, docs, "doc_id", "text")
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, those in rarer languages repeated until every language has its weight; one without text stays as it is or repeats."""
    known = jobs.languages(spark, table_dir)
    words, membership, rate, copy = [free_name(docs, name) for name in ("word_count", "membership", "rate", "copy")]
    judged = mixing.add_membership(docs.withColumn(words, jobs.word_count(F.col("text"))), "text", known, membership)
    steps = mixing.fit_rates(spark, stored(spark, judged.select(words, membership), "membership"), words, membership, known.names,
                             jobs.LANGUAGE_WEIGHTS, least=1.0)
    taken = judged.withColumn(rate, mixing.rate(steps, 1.0, membership))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), mixing.copies("doc_id", rate)))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: one row per piece of a document, with its ids, sequence and place there."""
    pieces = packing.token_pieces(docs, "doc_id", "text", jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID, jobs.CAPACITY, with_ids=True,
                                  remembered=REMEMBERED)
    return packing.pack(spark, pieces, ["doc_id", "piece"], "length", jobs.CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("mixing to target weights", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages in order, from the documents table of a folder."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, table_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
