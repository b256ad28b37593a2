"""Language identification by error-correcting output codes over character n-grams.

Each language has a codeword of bits, and each bit a binary classifier over
hashed letters and letter triples that tells the languages with a 1 from those
with a 0. A text gets the language whose codeword loses least against the
classifiers' margins, clearer bits weighing more; a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000  # labelled rows that a model learns from, at most
STRIPES = 64
BUCKETS = 1 << 16
AT_ONCE = 1 << 20  # characters looked up together
AMBIGUOUS = 0.7  # scores below leave the language open


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the letters and letter triples of a whole text; other characters count as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    codes = codes[(codes > 0) | np.r_[True, codes[:-1] > 0]]
    codes = np.r_[np.uint32(0), codes, np.uint32(0)]
    for at in range(0, len(codes) - 2, AT_ONCE):
        c = codes[at : at + AT_ONCE + 2]
        triples = (c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA6B) ^ c[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(17)
        single = c[1:-1][c[1:-1] > 0] * np.uint32(0x9E3779B1) >> np.uint32(17)
        yield np.concatenate([triples, single | np.uint32(BUCKETS // 2)])


def codewords(count: int) -> np.ndarray:
    """A row of bits (-1 or 1) per language: all splits of up to five languages, else the best of some random codes."""
    if count <= 5:
        splits = range(1, max(2, 1 << (count - 1)))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(count)])
    rng, best, most = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (count, 6 * int(np.ceil(np.log2(count)))))
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(count, dtype=int) * code.shape[1]
        if apart.min() > most and (np.abs(code.sum(axis=0)) < count).all():
            best, most = code, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits
    clearness: np.ndarray  # of each bit


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from ``docs`` (doc_id, text, lang); at most ``sample_rows`` documents, picked by a hash of the id.

    All languages take turns, so a rare one is learned however many rows the
    others have. Rows without text or language are left out. Without any, every
    text is undetermined.
    """
    sample = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    hashed = sample.distinct().withColumn("hash", F.xxhash64("doc_id"))
    # Turns are counted in stripes of a language, so that a frequent one is spread over tasks.
    stripe = Window.partitionBy("lang", F.pmod("hash", F.lit(STRIPES))).orderBy("hash", "doc_id")
    turns = hashed.withColumn("turn", F.row_number().over(stripe)).where(F.col("turn") <= sample_rows)
    picked = turns.orderBy("turn", "hash", "doc_id", "lang").limit(sample_rows).select("doc_id").distinct()
    sample = docs.where("text IS NOT NULL AND lang IS NOT NULL").join(F.broadcast(picked), "doc_id", "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                sums = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for g in grams(text):
                    sums += np.bincount(g, minlength=BUCKETS)
        for lang, sums in total.items():
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": pd.Series([lang] * len(used), dtype=object), "bucket": used, "n": sums[used]})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    totals: dict[str, np.ndarray] = {}
    # One row for each language, with its buckets and counts.
    for row in counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")
    ).collect():
        totals[row.lang] = np.bincount(row.buckets, row.counts, BUCKETS)
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    code = codewords(len(languages))
    shares = np.array([(totals[x] + 0.5) / (totals[x].sum() + 0.5 * BUCKETS) for x in languages])
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    log = [np.log(side.T @ shares / np.maximum(side.sum(axis=0), 1)[:, None] + 1e-12) for side in (ones, zeros)]
    weights = log[0] - log[1]
    # The mean margin that each language's own texts have; the least clear language sets a bit's weight.
    expected = (shares @ weights.T) * code
    clearness = np.maximum(expected.min(axis=0), 1e-3)
    return LanguageModel(languages, code, (weights / clearness[:, None]).T.astype(np.float32), clearness / clearness.sum())


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Language and score of a whole text; ``und`` and 0 if it has no letter."""
    total, count = np.zeros(model.weights.shape[1]), 0
    for g in grams(text or ""):
        letters = int((g >= BUCKETS // 2).sum())
        if letters:
            total += model.weights.take(g, axis=0).sum(axis=0, dtype=np.float64)
            count += len(g)
    if not count or not model.languages:
        return "und", 0.0
    margin = total / count
    loss = (np.logaddexp(0, -4 * model.code * margin) * model.clearness).sum(axis=1)
    odds = np.exp(-4 * (loss - loss.min()))
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def language(text: Column, model: LanguageModel) -> Column:
    """Struct column (lang, score, ambiguous) for whole texts."""
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [identify(t, model) for t in texts]
        score = np.array([s for _, s in found], float)
        return pd.DataFrame({"lang": pd.Series([x for x, _ in found], dtype=object), "score": score, "ambiguous": score < AMBIGUOUS})

    return of(text)
