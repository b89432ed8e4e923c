"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwall.llm.columns import free_name
from emberwall.llm.jobs import word_count
from emberwall.llm import (chat, hash_tree, host_rules, line_dedup, mixing, packing, permutation_index, simhash, token_store,
                           toxicity)

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefghiklmnoprstu") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def sentence(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n)).capitalize() + "."


def text(sentences: int) -> str:
    return " ".join(sentence(RNG.randint(5, 12)) for _ in range(sentences))


def table(spark, texts, **more):
    rows = [(i, t, "host", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, count string")


ODD = [None, "", "  \n\t ", "a", "a", "word " * 3000, "x\u0001y\0 z  q"]


def test_sharding_moves_rows_only_into_the_new_shard(spark):
    tree = hash_tree.even_tree(7)
    df = spark.range(3000).withColumnRenamed("id", "doc_id")
    rows = hash_tree.number_slots(hash_tree.assign_shards(hash_tree.assign_shards(df, "doc_id", tree), "doc_id",
                                                          hash_tree.with_own_region(tree, 7), "grown"), "doc_id").collect()
    assert all(r.grown in (r.shard, 7) for r in rows) and 250 < sum(r.grown == 7 for r in rows) < 500
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hash_tree.number_slots(hash_tree.assign_shards(df.limit(0), "doc_id", tree), "doc_id").count() == 0


def test_toxicity_on_held_out_texts(spark):
    bad = ["grobble", "snarfle", "quixnot"]  # made-up slurs
    rows = [(i, text(4) + (f" you {RNG.choice(bad)} {RNG.choice(bad)}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(spark, df, df.where("doc_id < 300").select("doc_id", "toxic"), "doc_id", "text", "toxic")
    scored = toxicity.add_scores(df.where("doc_id >= 300"), "text", model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.add_scores(table(spark, ODD), "text", model).collect())
    none = toxicity.fit(spark, df, df.where("false").select("doc_id", "toxic"), "doc_id", "text", "toxic")
    assert toxicity.add_scores(df.limit(1), "text", none).first().score == 0.5


def test_repeated_passages_go_and_the_first_stays(spark):
    passage, own = text(8), [text(6) for _ in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}", own[2], f"{own[3]} {passage} {own[4]}", own[5], own[5], *ODD]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark, table(spark, texts), "doc_id", "text").collect()}
    assert len(rows) == len(texts) and rows[0]["count"] == "kept"
    assert rows[0].text == texts[0] and rows[1].text == texts[1] and rows[3].text == own[5]
    assert rows[2].text == f"{own[3]} {own[4]}" and rows[2].deleted_lines == len(re.findall(r"[.](?= )| (?:[^ .]{5}|[^ .]{8}|[^ ]{4}[.]|[^ ]{7}[.])(?= )", f" {passage} "))
    assert rows[4].text == ""
    assert [rows[i].text for i in range(5, len(texts))] == ODD


def left_of_copies(spark, texts):
    rows = line_dedup.remove_repeated_lines(spark, table(spark, texts), "doc_id", "text").orderBy("doc_id").collect()
    return [r.text for r in rows]


def test_repeated_passages_go_whatever_their_sentence_lengths(spark):
    words = lambda n: " ".join(RNG.choice(VOCABULARY) for _ in range(n))
    two_long = [f"{sentence(26)} {sentence(26)}" for _ in range(30)]
    unpunctuated = [words(50) for _ in range(30)]
    texts = [f"{text(3)} {p} {text(3)}" for p in two_long] + [f"{words(40)} {p} {words(40)}" for p in unpunctuated]
    copies = [f"{text(3)} {p} {text(3)}" for p in two_long] + [f"{words(40)} {p} {words(40)}" for p in unpunctuated]
    left = left_of_copies(spark, texts + copies)
    assert left[:60] == texts
    gone = [len(was.split()) - len(now.split()) for was, now in zip(copies, left[60:])]
    assert gone[:30] == [52] * 30 and all(20 <= n <= 50 for n in gone[30:])


def test_a_line_that_stood_elsewhere_first_does_not_save_a_passage(spark):
    passages = [[sentence(18) for _ in range(3)] for _ in range(20)]
    unrelated = [f"{text(2)} {p[i % 3]} {text(2)}" for i, p in enumerate(passages)]
    own = [(text(3), text(3)) for _ in range(40)]
    held = [f"{a} {' '.join(p)} {b}" for p, (a, b) in zip(passages + passages, own)]
    left = left_of_copies(spark, unrelated + held)
    assert left[:40] == unrelated + held[:20]
    assert left[40:] == [f"{a} {b}" for a, b in own[20:]]


def test_only_what_one_earlier_text_holds_goes(spark):
    a, b, c = (sentence(12) for _ in range(3))
    texts = [f"{a} {text(2)}", f"{text(2)} {b} {c} {text(2)}", f"{a} {b} {c}", sentence(8)]
    shorter = [sentence(8) for _ in range(3)]
    spread = [f"{shorter[0]} {shorter[1]}", f"{shorter[1]} {shorter[2]}", " ".join(shorter)]
    left = left_of_copies(spark, texts + spread)
    assert left[2] == a and left[:2] + left[3:] == texts[:2] + texts[3:] + spread


def test_packing_round_trip(spark):
    lengths = [RNG.randint(1, 100) for _ in range(700)] + [100] * 50
    df = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, plan string")
    rows = packing.pack(spark, df, ["doc_id", "piece"], "length", 100).collect()
    places = collections.defaultdict(list)
    for r in rows:
        assert r.length == lengths[r.doc_id] and r.plan == "x"
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    assert len(rows) == len(lengths) and len(places) <= 1.03 * sum(lengths) / 100
    assert packing.pack(spark, df.limit(0), ["doc_id", "piece"], "length", 100).count() == 0


def test_packing_blocks_stay_small_when_all_pieces_share_a_key(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 100)
    df = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("piece"), (F.col("id") % 50 + 1).alias("length"))
    rows = packing.pack(spark, df, ["doc_id", "piece"], "length", 100).collect()
    blocks = collections.Counter(r.sequence_id >> 32 for r in rows)
    assert len(rows) == 1000 and len(blocks) == 10 and max(blocks.values()) < 200


def test_packed_sequences_hold_their_token_ids(spark):
    import corpus_pipeline

    texts = [text(3), text(400), None]
    docs = table(spark, [*texts, texts[0]]).withColumn("doc_id", F.col("doc_id") % 3)  # the first document is there twice
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(r.doc_id == 0 for r in rows) == 2 and sum(r.doc_id == 1 for r in rows) > 1
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32


def test_token_files_give_every_document_back(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    texts = [text(3) for _ in range(40)] + ODD + ["don't  stop $$$, x!! A².. <|endoftext|>", "été é \n b"]
    manifest = token_store.write_store(spark, table(spark, texts), "doc_id", "text", file, 2)
    start = 0
    for i, r in enumerate(token_store.read_store(manifest).orderBy("key").collect()):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (r.key, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)
    found = token_store.TokenFile(manifest.first().file).find(np.array([10 ** 12, -5]))
    assert found.tolist() == [-1, -1]


def test_missing_keys_clashing_columns_and_empty_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a b"), (3, None), (1, "c")], "doc_id long, text string")
    read = token_store.read_store(token_store.write_store(spark, docs, "doc_id", "text", file, 2)).orderBy("start").collect()
    assert [r.key for r in read] == [None, 1, 3]
    pieces = spark.createDataFrame([(1, 5, "x"), (2, 6, "y")], "doc_id long, length long, `offset` string")
    packed = packing.pack(spark, pieces, ["doc_id"], "length", 16)
    assert packed.columns.count("offset") == 1 and sorted(r.offset + r.length for r in packed.collect())[-1] == 11
    texts = spark.createDataFrame([(t,) for t in ("", None, " ", " a\tb ")], "text string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [0, 0, 0, 2]
    assert free_name(docs, "rate") == "rate" and free_name(docs.withColumn("Rate", F.lit(1)), "rate") == "rate_"


def test_mixing_meets_its_targets(spark):
    words = {"a": ["alo", "bela", "cara"], "b": ["xuq", "zuk", "wuz"]}  # two made-up languages
    rows = [(i, " ".join(RNG.choice(words["ab"[i % 5 == 0]]) for _ in range(200)), "ab"[i % 5 == 0]) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = mixing.learn_domains(df.drop("lang"), df.drop("text"), "doc_id", "text", "lang")
    judged = mixing.add_membership(df.withColumn("n", F.lit(200.0)), "text", known).drop("text").cache()
    for least in (0.0, 1.0):
        steps = mixing.fit_rates(spark, judged, "n", "membership", known.names, {"a": 0.6, "b": 0.4}, least)
        sums = {r.lang: r.s for r in judged.withColumn("r", mixing.rate(steps, least)).groupBy("lang").agg(F.sum("r").alias("s")).collect()}
        assert sums["b"] / (sums["a"] + sums["b"]) == pytest.approx(0.4, abs=0.01)
    assert mixing.add_membership(table(spark, ODD), "text", known).where(F.size("membership") == 2).count() == len(ODD)


def test_mixing_meets_weights_when_one_domain_dominates(spark):
    weights = {"a": 0.55, "b": 0.16, "c": 0.16, "d": 0.13}
    rows = [(n, [0.97 if i == j else 0.01 for j in range(4)]) for i, n in enumerate((990.0, 6.0, 3.0, 1.0))]
    df = spark.createDataFrame(rows, "n double, membership array<double>")
    steps = mixing.fit_rates(spark, df, "n", "membership", list(weights), weights, 1.0)
    taken = df.withColumn("r", mixing.rate(steps, 1.0)).collect()
    sums = np.sum([np.array(r.membership) * r.n * r.r for r in taken], axis=0)
    assert sums / sums.sum() == pytest.approx(list(weights.values()), rel=0.003) and min(r.r for r in taken) >= 1
    alike = spark.createDataFrame([(5.0, [0.5, 0.5])], "n double, membership array<double>")
    with pytest.raises(ValueError, match="no rates found"):
        mixing.fit_rates(spark, alike, "n", "membership", ["a", "b"], {"a": 0.9, "b": 0.1}, 1.0)


def test_very_long_chat_turns_are_read_or_refused(spark):
    long = spark.range(1).select(F.struct(F.lit("human").alias("role"), F.repeat(F.lit("a"), (F.col("id") + 21_000_000).cast("int")).alias("text")).alias("record"))
    turn = F.col("turns")[0]
    r = chat.canonical_turns(long, "record").select("layout", turn["role"].alias("role"), F.length(turn["text"]).alias("n")).first()
    assert tuple(r) == ("turn", "user", 21_000_000)
    with pytest.raises(Exception, match="too long"):
        chat.canonical_turns(long.select(F.to_json("record").alias("record")), "record").select("layout", F.size("turns")).collect()


def test_chat_layouts_and_escapes(spark):
    # made-up records in several layouts; the last ones are unknown or broken
    spoof = "\\<|turn_end|> <\\| hi"
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":3}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}', '{"instruction":"q","input":"","output":"a"}',
               '{"prompt":"q","response":"a"}', '{"other":1}', "no json", None]
    df = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv long, turn int, record string")
    made = df.select(F.lit(99).cast("long").alias("conv"), "turn", F.to_json(F.struct(F.lit("assistant").alias("role"), F.lit(spoof).alias("text"))).alias("record")).limit(1)
    out = chat.format_conversations(df.union(made), "conv", "turn", "record").select(
        "conv", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss")).alias("said"))
    got = {r.conv: ([tuple(t) for t in r.turns], r.said) for r in out.collect()}
    assert all(got[i] == ([("user", "q"), ("assistant", "a")], "a") for i in range(4))
    assert got[4] == got[5] == got[6] == ([], "") and got[99] == ([("assistant", spoof)], spoof)


def test_simhash_groups_match_all_pairs(spark):
    base = [text(30) for _ in range(15)]
    texts = base + [t.replace(t.split()[9], "zz", 1) for t in base] + base[:5] + ODD
    rows = simhash.near_duplicates(spark, table(spark, texts), "doc_id", "text").collect()
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    assert {r.doc_id: r.component_id for r in rows} == {i: root(i) for i in range(len(texts))}


def test_codewords_find_every_pair_within_four_bits():
    rng, nearby = np.random.default_rng(2), simhash.nearby_codewords()
    for _ in range(300):
        a = int(rng.integers(0, 2 ** 63))
        b = a ^ sum(1 << int(k) for k in rng.choice(64, 4, replace=False))
        own, keys = simhash.codeword_keys(np.array([a, b], np.uint64), nearby)
        assert set(keys[own == 0]) & set(keys[own == 1])


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.5 * rng.normal(size=(3000, 16))
    vectors[100:160] = vectors[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = permutation_index.nearest(spark, df, "vec_id", "embedding", F.col("vec_id") % 50 == 0).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for q in range(0, 3000, 50):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -cosine))[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == [101, 102, 103, 104, 105]


def test_quality_facts_and_host_verdicts(spark):
    texts = [text(5) for _ in range(20)] + ["one two three four five six\n" * 4 + "a # b\n", *ODD]
    df = table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 20, "good").otherwise("bad"))
    rows = {r.doc_id: r for r in host_rules.apply_host_rules(spark, df, "doc_id", "text", "source").collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].word_chars) == (len(words), len(repeated), sum(map(len, words)))
    assert rows[20].n_dup_lines == 3 and rows[20].n_symbols == 1
    assert all(rows[i].kept for i in range(20)) and not any(rows[i].kept for i in range(20, len(texts)))
