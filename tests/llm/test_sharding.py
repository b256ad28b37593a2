"""Shards of equal bytes over small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.llm import sharding
from tests.llm.helpers import documents, sentences


def rows_by_shard(df) -> dict[int, list]:
    found: dict[int, list] = {}
    for r in df.collect():
        found.setdefault(r["shard"], []).append(r)
    return found


def size(text) -> int:
    return len((text or "").encode()) + 8


@pytest.mark.parametrize("stretch", [64 << 20, 3000])
def test_every_row_once_in_shards_of_equal_bytes(spark, monkeypatch, stretch):
    monkeypatch.setattr(sharding, "STRETCH_BYTES", stretch)
    texts = sentences(900, 12) + [None, "", "é" * 300] + ["the same text again and again"] * 500
    ids = [*range(903), *[7] * 500]  # the last 500 rows are equal in all columns
    found = rows_by_shard(sharding.sharded(documents(spark, texts, ids), 7))
    assert sorted(found) == list(range(7))
    every = [r for rows in found.values() for r in rows]
    assert sorted((r["doc_id"], r["text"] or "") for r in every) == sorted((i, t or "") for i, t in zip(ids, texts))
    fair = sum(map(size, texts)) / 7
    for rows in found.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(size(r["text"]) for r in rows) - fair) <= max(map(size, texts)) + 0.002 * fair
    copies = [sum(r["text"] == texts[-1] for r in rows) for rows in found.values()]
    assert max(copies) < 500  # equal rows may be split


def test_splitters_are_the_nearest_row_boundaries(spark):
    sizes = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    places = [i * 10**17 - 5 * 10**17 for i in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(places, sizes)), "place long, size long")
    for shards in (2, 3, 5):
        got = sharding.splitters(rows, shards, tolerance=0)
        for i, at in enumerate(got):
            wanted = sum(sizes) * (i + 1) / shards
            nearest = min(abs(sum(sizes[:k]) - wanted) for k in range(len(sizes) + 1))
            assert abs(sum(s for p, s in zip(places, sizes) if p < at) - wanted) == nearest


def test_order_depends_on_content_and_other_columns_stay(spark):
    docs = documents(spark, sentences(60, 5)).withColumn("slot", F.lit("old")).withColumn("place_of_doc", F.lit("mine"))
    first = sharding.sharded(docs, 3)
    assert first.columns == ["doc_id", "text", "lang", "source", "n_chars", "place_of_doc", "shard", "slot"]
    assert sorted(first.collect()) == sorted(sharding.sharded(docs.repartition(5), 3).collect())
    assert sharding.sharded(docs.limit(0), 3).collect() == []
    assert sharding.sharded(docs.limit(1), 3).count() == 1
