"""Byte-pair encoding, fill-in-the-middle texts and the divergence audit, against a library, brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from emberwall.llm import byte_pairs, divergence, fill_middle

RNG = random.Random(11)
# Made-up texts: nothing, white space of all kinds, repeats, several scripts, marks, and very long runs.
ODD = [None, "", " ", "  \n\t x  ", "a" * 5000, " " + "ab" * 900, "word " * 3000, "日本語のテキスト" * 40, "it's 1234567 o'clock!!", "x<P>y\nz", "\n" * 3000, "é\r\nß\0"]
TEXTS = ODD + ["".join(RNG.choice(RNG.choice(["the in ", "abc", " \n", "äö1.,'s"])) for _ in range(RNG.randint(1, 400))) for _ in range(200)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], f"host{i % 4}", i) for i, t in enumerate(TEXTS)] + [(None, "no key", "en", "host0", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(file), special_tokens={})
    coded = byte_pairs.encode(docs, "text", file)
    rows = coded.select("doc_id", "n", "ids", byte_pairs.decode(coded.ids, file).alias("back")).where("doc_id is not null").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.n == r.doc_id and r.ids == library.encode_ordinary(TEXTS[r.doc_id] or "") and r.back == (TEXTS[r.doc_id] or "").encode()
    assert byte_pairs.encode(docs.limit(0), "text", file).count() == 0
    with pytest.raises(ValueError):
        byte_pairs.encode(docs, "text", file, "lang")


def test_windows_grow_until_tokens_outside_stay(spark):
    encoder = byte_pairs.Encoder(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    for _ in range(300):
        whole = "".join(RNG.choice("abehint") for _ in range(RNG.randint(2, 60))).encode()
        cut = RNG.randrange(1, len(whole))
        assert encoder.join(encoder.merge(whole[:cut]), encoder.merge(whole[cut:])) == encoder.merge(whole)


def test_middles_are_whole_lines_and_texts_come_back(spark, docs):
    made = fill_middle.transform(docs, "doc_id", "text", seed=7)
    rows = made.withColumn("back", fill_middle.restore(made.output, made.form)).collect()
    assert len(rows) == len(TEXTS) + 1 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no key" if r.doc_id is None else TEXTS[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or "<P>" in text:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected and r.n == len(lines) and r.back == text


def test_divergence_equals_brute_force(spark, docs):
    got = [tuple(r) for r in divergence.audit(spark, docs, "text", "lang", "source", least_docs=3, top=5).collect()]
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate({i: i + 32 for i in range(65, 91)}))
        counts[r.lang or "", r.source].update(terms)
        held[r.lang or ""].update(set(terms))
    expected = []
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= 3]
        others = [s for own, s in counts if own == lang]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10 ** 9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in others), Counter()))
        pairs = sorted((-sum(abs(p[t] - x) for t, x in shares(counts[lang, s]).items()), s) for s in others if s != source)
        more = sorted((q[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t])[:5]
        expected += [(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(pairs, 1)] + [(lang, source, "term", t.decode(), -v, i) for i, (v, t) in enumerate(more, 1)]
    assert sorted(got) == sorted(expected)
    assert divergence.audit(spark, docs.limit(0), "text", "lang", "source").count() == 0


def test_joint_tables_in_slabs(monkeypatch):
    import pandas as pd

    sources, terms = [f"s{i}" for i in range(9)], range(40)
    number = {(s, t): RNG.choice([0, 0, 1, 2, 5]) for s in sources for t in terms}
    share = lambda s, n: 100 * n + int(s[1:])
    rows = [("en", 0, s, None, 0, share(s, 0)) for s in sources] + [("en", 0, s, str(t), n, share(s, n)) for (s, t), n in number.items() if n]
    block = pd.DataFrame(rows, columns=["lang", "block", "source", "term", "n", "share"])
    monkeypatch.setattr(divergence, "COLUMNS", 7)
    got = {(r.source, r.item): r.value for r in divergence._distances(block).itertuples()}
    assert got == {(a, b): sum(abs(share(a, number[a, t]) - share(b, number[b, t])) for t in terms) for a in sources for b in sources if a != b}
    assert np.all(np.array(list(got.values())) > 0)
