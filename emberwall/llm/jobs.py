"""Corpus jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwall.llm import (byte_pairs, chat, divergence, fill_middle, hash_tree, host_rules, line_dedup, mixing, packing, permutation_index,
                           simhash, token_store, toxicity)
from emberwall.sources.tables import read_table, stored

SHARDS = 24
CAPACITY = 1024
END_ID = 2
#: Share of all words that each language is to have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A fifth of the documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, table_dir: str) -> toxicity.Model:
    """Fitted on labelled documents, but for those held out."""
    labels = read_table(spark, table_dir, "labels").where(~_held_out()).select("doc_id", "toxic")
    texts = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return toxicity.fit(spark, texts, labels, "doc_id", "text", "toxic")


def shard_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deal all documents over 24 shards by key, and say where each goes if a shard is added.

    Per document: size (bytes of the text plus 8), crc32 of the text, shard, slot
    (its gapless number within the shard) and the shard it has in a tree with one
    more. The key alone decides, so `law` is "key": equal texts may lie apart.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", (F.length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"))
    tree = hash_tree.even_tree(SHARDS)
    sharded = hash_tree.assign_shards(docs, "doc_id", tree)
    grown = hash_tree.assign_shards(sharded, "doc_id", hash_tree.with_own_region(tree, SHARDS), "grown_shard")
    return hash_tree.number_slots(grown, "doc_id")


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) of every document and the smallest doc_id that near copies link it to."""
    groups = simhash.near_duplicates(spark, read_table(spark, table_dir, "documents"), "doc_id", "text")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def format_chats(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format conversations of one row per turn, store them, and digest what the stored texts hold.

    Per conversation: number of turns, sha256 of all roles and texts, length and
    sha256 of what the loss mask covers, and length of the formatted text.
    """
    records = conversations.select("conv_id", "turn", F.struct("role", "text").alias("record"))
    formatted = stored(spark, chat.format_conversations(records, "conv_id", "turn", "record"), "chats")
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss_text(F.col("formatted"), F.col("loss")).alias("said"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("said").cast("long").alias("loss_chars"), F.sha2(F.col("said").cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text facts of every document, whether it fails the base rules, and whether it is kept given its host's record."""
    judged = host_rules.apply_host_rules(spark, read_table(spark, table_dir, "documents"), "doc_id", "text", "source")
    return judged.select("doc_id", *host_rules.FACTS, "base_failed", "kept", "source", "host_rate")


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability that each document is toxic, judged by its whole text, and the verdict at one half."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    scored = toxicity.add_scores(docs, "text", toxicity_model(spark, table_dir)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; one row per piece, with its place."""
    docs = read_table(spark, table_dir, "documents")
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), END_ID, CAPACITY)
    return packing.pack(spark, pieces, ["doc_id", "piece"], "length", CAPACITY)


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary files, and read every document back by its key."""
    docs = read_table(spark, table_dir, "documents")
    manifest = token_store.write_store(spark, docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_store.read_store(manifest).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, by cosine over the whole table."""
    vectors = read_table(spark, table_dir, "embeddings")
    found = permutation_index.nearest(spark, vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))


def deduplicate_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one holds, and how many lines went."""
    docs = read_table(spark, table_dir, "documents")
    return line_dedup.remove_repeated_lines(spark, docs, "doc_id", "text").select("doc_id", "text", "deleted_lines")


def languages(spark: SparkSession, table_dir: str) -> mixing.Domains:
    """What the languages look like, learned from the labelled documents."""
    known = read_table(spark, table_dir, "labels").select("doc_id").distinct()
    docs = read_table(spark, table_dir, "documents")
    return mixing.learn_domains(docs.select("doc_id", "text"), docs.select("doc_id", "lang").join(known, "doc_id"), "doc_id", "text", "lang")


def word_count(text: Column) -> Column:
    """Words between white space, as a double; null and empty texts have none."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "\\s+"), lambda word: word != "")).cast("double")


def mix_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rate at which to take every document so that languages get their weights, and how many copies that makes.

    No document's rate is under 1: rarer languages are repeated, nothing is dropped.
    """
    known = languages(spark, table_dir)
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", word_count(F.col("text")).alias("tokens"))
    judged = stored(spark, mixing.add_membership(docs, "text", known).drop("text"), "membership")
    steps = mixing.fit_rates(spark, judged, "tokens", "membership", known.names, LANGUAGE_WEIGHTS, least=1.0)
    named = F.map_from_arrays(F.array(*map(F.lit, known.names)).cast("array<string>"), F.col("membership"))
    return (judged.withColumn("rate", mixing.rate(steps, 1.0)).withColumn("copies", mixing.copies("doc_id", "rate"))
            .select("doc_id", "tokens", named.alias("membership"), "rate", "copies"))


def fill_middles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cut every document at two line ends for fill-in-the-middle training, and digest the output and the text restored from it."""
    made = fill_middle.transform(read_table(spark, table_dir, "documents"), "doc_id", "text", seed=7)
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(fill_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def source_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that each source overuses."""
    return divergence.audit(spark, read_table(spark, table_dir, "documents"), "text", "lang", "source")


def byte_pair_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary for many languages, decode the ids, and digest both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode(read_table(spark, table_dir, "documents").select("doc_id", "text"), "text", ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
