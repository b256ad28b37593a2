"""The source mix: targets by hand, words near them, and the schedule's evenness."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from freightlens.llm import mixing
from tests.llm.helpers import documents, sentences


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Water-filling one source at a time."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, out = share * sum(sizes.values()), set(sizes), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


@pytest.mark.parametrize("block_words", [50, 4096])
def test_taken_words_come_near_their_targets(spark, block_words):
    texts = sentences(900, 60) + ["", None, "long " * 3000]
    # Made up for the test: a hot source, a null one, a non-ASCII one and an empty one.
    sources = [("hot", "hot", "b", None, "é")[i % 5] for i in range(902)] + ["hot"]
    texts, sources = texts + [""], sources + ["empty"]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix(docs, block_words=block_words).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken == r.size * r.copies <= 2 * r.size
        assert len(set(r.slots)) == r.copies
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets(sizes)[r.source])
        assert abs(taken[r.source] - r.target) <= 120
    again = mixing.mix(docs.repartition(7), block_words=block_words).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}
    mixed = mixing.mixed(docs, block_words=block_words)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_every_stretch_of_the_schedule_holds_each_source_in_its_share(spark):
    rows = [("a", 1, 9, 40_000, 40_000.0), ("b", 2, 9, 10_000, 20_000.0), ("c", 3, 9, 4_000, 4_000.0)]
    given = spark.createDataFrame(rows, "source string, source_no int, docs long, source_size long, target double")
    slots = sorted(mixing.schedule(given, 100).collect(), key=lambda r: r.time)
    assert Counter(r.source_no for r in slots) == {1: 400, 2: 200, 3: 40}
    assert {(r.source_no, r.block, r["pass"]) for r in slots if r.source_no == 2} == {(2, b, p) for b in range(100) for p in (0, 1)}
    half = Counter(r.source_no for r in slots[:320])
    assert abs(half[1] - 200) <= 12 and abs(half[2] - 100) <= 12 and abs(half[3] - 20) <= 12


def test_mix_lies_in_the_order_of_the_schedule(spark, tmp_path):
    # Made up for the test: a source with most documents comes first in the table.
    sources = ["a"] * 1200 + ["b"] * 600 + ["c"] * 200
    docs = documents(spark, ["one two three four"] * 2000, sources=sources).withColumn("time_of_doc", F.lit("mine"))
    mixed = mixing.mixed(docs, block_words=40)
    assert mixed.columns == docs.columns
    rows = [r.source for r in mixed.collect()]
    share = {s: n / len(rows) for s, n in Counter(rows).items()}
    for start in range(0, len(rows) - 499, 500):
        stretch = Counter(rows[start : start + 500])
        assert all(abs(stretch[s] - 500 * share[s]) <= 60 for s in share), (start, stretch)


def test_no_documents_and_no_words(spark):
    assert mixing.mix(documents(spark, ["a"]).limit(0)).count() == 0
    assert [r.taken for r in mixing.mix(documents(spark, ["", None, " "])).collect()] == [0, 0, 0]
    assert [r.taken for r in mixing.mix(documents(spark, ["a b"] * 4, [None] * 4)).collect()].count(4) == 2
