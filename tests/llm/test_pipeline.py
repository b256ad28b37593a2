"""The whole corpus pipeline over a small made-up corpus with known copies and insults."""

from __future__ import annotations

import random

import corpus_pipeline
from freightlens.llm import simhash
from tests.llm.helpers import documents, sentences

LETTERS = str.maketrans("0123456789", "aeioubdgmn")


def _prose(count: int, words: int, seed: int) -> list[str]:
    return [s.translate(LETTERS) for s in sentences(count, words, seed, vocabulary=3000)]


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(5)
    clean = [f"{s} end{i}" for i, s in enumerate(_prose(150, 60, 1))]
    # Made up for the test: invented insults between ordinary words.
    insults = ["you grobnak", "such a dunzel", "filthy vokmar"]
    toxic = [" ".join(w for part in _prose(3, 20, i + 50)
                      for w in (part, rng.choice(insults), rng.choice(insults))) for i in range(60)]
    long = " ".join(_prose(10, 100, 9))
    near = f"{long} more"
    assert (simhash.simhash(long) ^ simhash.simhash(near)).bit_count() <= simhash.MAX_BITS
    texts = [*clean, *toxic, clean[0], clean[0].upper(), long, near, None, ""]
    first = len(clean) + len(toxic)
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= len(clean))) for i in range(first)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of equal texts the largest id stays, of near copies the smallest; empty texts are equal.
    expected = {*range(1, len(clean)), first + 1, first + 2}
    kept = {r.doc_id for r in rows}
    assert kept - {first + 5} == expected
    assert all(r.length > 0 for r in rows)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, at, size), (b, following, _) in zip(places, places[1:]):
        assert following == (at + size if a == b else 0)
