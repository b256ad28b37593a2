"""Exact and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freightlens.llm import components, exact_dedup, simhash
from tests.llm.helpers import documents, sentences

# Made up for the test: equal but for case, empty, null, very long, non-ASCII case, a repeated row and a null id.
TEXTS = ["One two", "one TWO", "", None, "É", "é", "x " * 100_000, "X " * 100_000, "one two", "alone", "alone", "z"]
IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, None]


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups(spark):
    rows = exact_dedup.exact_groups(documents(spark, TEXTS, IDS)).collect()
    assert len(rows) == len(TEXTS)
    groups = {}
    for i, t in zip(IDS, TEXTS):
        groups.setdefault(lowered(t), []).append(i)
    expected = sorted(
        (str(i), str(max(ids, key=lambda x: x or -1)), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_a_full_filter_changes_nothing(spark):
    docs = documents(spark, sentences(3000, 1, vocabulary=300)).select("doc_id", exact_dedup.text_digest("text").alias("digest"))
    repeated = {r.digest for r in docs.groupBy("digest").count().where("count > 1").collect()}
    few = {r.digest for r in docs.where(exact_dedup.possibly_repeated(docs)).collect()}
    assert repeated <= few and len(few) < docs.select("digest").distinct().count()
    assert repeated <= {r.digest for r in docs.where(exact_dedup.possibly_repeated(docs, 32_768)).collect()}


def test_exact_copies_dropped_with_other_columns(spark):
    docs = documents(spark, TEXTS, IDS).withColumnRenamed("n_chars", "digest_of_text")
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [9, 4, 5, 6, 8, 10, None]))
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def fingerprint(text):
    words = lowered(text).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "  ", "One", "one two", "a b c", "A b\tc\n d", " ".join(sentences(1, 900)), "é à ß " * 300])
def test_fingerprint(text):
    assert simhash.simhash(text) == fingerprint(text)


def brute_roots(values, bits):
    """The least value of each value's component."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in root:
            low = min(root[b] for b in root if (a ^ b).bit_count() <= bits)
            changed, root[a] = changed or low < root[a], min(low, root[a])
    return root


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_all_near_fingerprints(spark, bits):
    rng = random.Random(bits)
    values = {0, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):  # a chain of small changes
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    prints = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fp long")
    found = {r.fp % 2**64: r.root for r in simhash._roots(prints, bits).collect()}
    expected = brute_roots(values, bits)
    assert len(found) == len(expected)
    pairs = {(found[v], expected[v]) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_near_groups_and_one_document_of_each_stays(spark):
    base = sentences(40, 60)
    texts = base + [t + " end" for t in base[:20]] + ["", None, "  "] + [base[0]] * 30
    ids = [*range(500, 500 + len(texts) - 1), None]
    docs = documents(spark, texts, ids).withColumnRenamed("n_chars", "row_of_doc")
    prints = {i: fingerprint(t) for i, t in zip(ids, texts)}
    roots = brute_roots(set(prints.values()), 2)
    least = {}
    for i, p in prints.items():
        if i is not None:
            least[roots[p]] = min(i, least.get(roots[p], i))
    rows = simhash.near_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: least[roots[p]] for i, p in prints.items()}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    assert simhash.near_groups(docs.limit(0)).count() == simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (None, 7)], "a long, b long")
    found = {r.node: r.root for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_tables_beyond_one_filter_are_worked_through_in_ranges(spark, monkeypatch):
    texts = [f"text {i % 700}" for i in range(1000)] + [None, ""]
    docs = documents(spark, texts).withColumn("digest_range", F.lit("mine"))
    whole = sorted(map(tuple, exact_dedup.exact_groups(docs).collect()))
    kept = sorted(map(tuple, exact_dedup.drop_exact_copies(docs).collect()), key=str)
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", 4000)
    assert len(exact_dedup.by_range(docs, "text", 1002)) == 5
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).collect())) == whole
    again = exact_dedup.drop_exact_copies(docs)
    assert again.columns == docs.columns
    assert sorted(map(tuple, again.collect()), key=str) == kept and len(kept) == 701
