"""Spelling variants among made-up words, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from freightlens.llm import spelling
from tests.llm.helpers import documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(found: list[str], min_letters: int, ratio: int) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(found).items() if n >= 2 and len(w) >= min_letters}
    rows, forms = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if v != w and one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * n:
            forms[w] = best
        rows[w] = (n, len(near), counts[forms[w]] if w in forms else None)
    out = {}
    for w, (n, near, form_n) in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, n, near, form_n)
    return out


@pytest.mark.parametrize("tile", [2048, 16])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 7)
    rng = random.Random(3)
    base = ["".join(rng.choice("abéiÿ") for _ in range(rng.randint(3, 5))) for _ in range(300)]
    found = [w for w in base for _ in range(int(rng.paretovariate(0.4)) % 400 + 1)]
    df = spark.createDataFrame([(w,) for w in [*found, None, "no-word", "no-word"]], "word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.variants(df, min_letters=3, ratio=2).collect()}
    assert got == expected(found, 3, 2)
    assert any(root not in (w, form) for w, (form, root, *_) in got.items())  # some chain has several steps


def test_words_of_texts(spark):
    docs = documents(spark, ["Éclairs! ECLAIRS, été; a_lettuce1radishes", None, "", "short"])
    assert [r["word"] for r in spelling.words(docs).collect()] == ["Éclairs", "eclairs", "lettuce", "radishes"]
    assert spelling.variants(spelling.words(docs.limit(0))).collect() == []


def test_long_words_and_repeated_letters(spark):
    long = "a" * 300
    found = [long] * 30 + [long + "a"] * 2 + [long[:-1] + "b"] * 3 + ["b" + long] * 2
    got = {r["word"]: r["form"] for r in spelling.variants(spark.createDataFrame([(w,) for w in found], "word string")).collect()}
    assert got == {long: None, long + "a": long, long[:-1] + "b": long, "b" + long: long}
