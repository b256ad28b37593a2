"""Lattice probabilities and exact vector search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.llm import language_model, vector_search
from tests.llm.helpers import documents, sentences


def test_lattice_sums_over_all_segmentations():
    names = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"\x00a", b"bc", b"cc"]
    rng = np.random.default_rng(1)
    weights = np.log(rng.dirichlet(np.ones(len(names))))
    pieces = language_model.Pieces(names)
    of = {n: math.exp(w) for n, w in zip(names, weights)}

    def brute(rest):
        return 1.0 if not rest else sum(of[rest[:n]] * brute(rest[n:]) for n in range(1, min(3, len(rest)) + 1) if rest[:n] in of)

    words = [b"abcc", b"a", b"abcabc", b"zz", b"ccab", "é".encode()]
    usage = np.zeros(len(names))
    found = language_model.log_marginals(words, pieces, weights, usage)
    assert np.exp(found) == pytest.approx([brute(b"\x00" + w) for w in words])
    assert sum(u * len(n) for u, n in zip(usage, names)) == pytest.approx(sum(len(w) + 1 for w in words))
    assert np.isfinite(language_model.log_marginals([b"x" * 100_000], pieces, weights)).all()


def test_long_words_are_summed_over_all_segmentations(monkeypatch):
    rng = np.random.default_rng(4)
    names = [bytes([b]) for b in range(256)] + [b"ab", b"ba", b"aab", b"\x00a", b"abab", b"b" * 9]
    weights = np.log(rng.dirichlet(np.ones(len(names))))
    of = dict(zip(names, weights))
    words = [bytes(rng.choice(list(b"ab"), size)) for size in (119, 120, 121, 500, 1000)] + [b"b" * 300, b"", b"a"]

    def plain(word: bytes) -> float:
        known = [0.0]
        for end in range(1, len(word) + 1):
            known.append(np.logaddexp.reduce([known[at] + of[word[at:end]] for at in range(max(0, end - 9), end) if word[at:end] in of]))
        return known[-1]

    monkeypatch.setattr(language_model, "PLACES_AT_ONCE", 64)
    found = language_model.log_marginals(words, language_model.Pieces(names), weights)
    assert found == pytest.approx([plain(b"\x00" + w) for w in words])


def test_scores_add_up(spark):
    texts = sentences(300, 30, vocabulary=4000) + [None, "", "W1 w1\tw1", "new-word", "é" * 5000]
    docs = documents(spark, texts + [texts[0]], [*range(len(texts)), 0])
    model = language_model.learn(docs.where("doc_id < 250"), language_model.piece_vocabulary_path())
    counts = {}
    for text in [*texts[:250], texts[0]]:
        for w in [*(text or "").lower().split(), " "]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (n, v)
    rows = language_model.score(docs, model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").lower().split(), " "]
        assert r.n_tokens == len(tokens) and r.n_known == sum(t in counts for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (n + v + 1)) for t in tokens))
        assert r.score < 0
    # Frequent words summed in place and rare ones joined score alike.
    few = language_model.LanguageModel(**{**vars(model), "frequent": dict(list(model.frequent.items())[:20])})
    again = {(r.doc_id, round(r.base_score, 6), round(r.score, 6)) for r in language_model.score(docs, few).collect()}
    assert again == {(r.doc_id, round(r.base_score, 6), round(r.score, 6)) for r in rows}


def test_scores_without_training_texts(spark):
    model = language_model.learn(documents(spark, ["a"]).limit(0), language_model.piece_vocabulary_path())
    assert [r.score < 0 for r in language_model.score(documents(spark, ["a b"]), model).collect()] == [True]


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_top_k_is_exact(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 90)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = random.Random(3)
    vectors = [(i % 390, [rng.gauss(0, 1) * math.exp(rng.gauss(0, spread)) / (j + 1) for j in range(24)]) for i in range(400)]
    # Made up for the test: repeats, ties, and vectors that take no part.
    vectors += [(1000 + i, vectors[3][1]) for i in range(40)] + [
        (2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2020, [float("inf")] * 24), (None, [9.0] * 24), (2040, [0.0] * 24), (2060, [])
    ]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    sound = [(i, np.floor(64 * np.array(v + [0.0] * (24 - len(v)))).astype(int)) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for a, (q, x) in enumerate(sound):
        if q % 20 == 0:
            scores = sorted((-int(x @ y), i) for b, (i, y) in enumerate(sound) if b != a)[:20]
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    found = vector_search.top_k(df, F.col("vec_id") % 20 == 0, 20).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k(df.limit(3), F.col("vec_id") == 0, 20).count() == 2
    assert vector_search.top_k(df.limit(0), F.col("vec_id") == 0, 20).count() == 0
