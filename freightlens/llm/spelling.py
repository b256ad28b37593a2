"""Grouping spelling variants: words that differ by one letter from a much more frequent one.

A word's letters are counted. One inserted or deleted letter changes one count
by one, a replaced letter two counts, so the squared distance of the counts of
such words is at most two. Words are dealt to blocks, all distances within a
block come from one matrix product per tile, and the few close pairs are
verified letter by letter.

Blocks hold words of adjacent lengths. To keep them small, letters fall into
eight classes, and a block is named by how often its words use each class. A
word belongs to the block of its own class counts, and to each block with one
letter less: two words within one edit then meet in just one block, where at
most one of them has a letter more than the block's name in any class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import stored

LETTERS = r"a-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10  # times that a form is more frequent than its variant
CLASSES = 8
TILE = 2048
PAIRS_AT_ONCE = 200_000
ROWS_AT_ONCE = 50_000
COLUMNS = 26 + 64  # a letter of its own for each: a-z, then U+00C0 to U+00FF


def words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id and word for each run of at least ``min_letters`` letters in the texts of ``docs``; A-Z are lower-cased."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def letter_codes(texts: list[str]) -> np.ndarray:
    """One row of letter codes per word, -1 after its end."""
    width = max(map(len, texts), default=0)
    codes = np.frombuffer("".join(t.ljust(width, "\0") for t in texts).encode("latin-1"), np.uint8).reshape(len(texts), width)
    return np.where(codes == 0, -1, np.where(codes >= 192, codes.astype(np.int16) - 192 + 26, codes.astype(np.int16) - 97))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    counts = np.zeros((len(codes), COLUMNS + 1), np.float32)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts[rows, column] += 1  # -1 lands in the spare last column
    return counts[:, :-1]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row: whether the words ``a`` and ``b``, as letter codes, differ by exactly one edit."""
    length_a, length_b = (a >= 0).sum(1), (b >= 0).sum(1)
    swap = length_a > length_b
    if swap.any():
        a, b = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    differ = a != b
    rest = np.arange(a.shape[1] - 1) >= differ.argmax(1)[:, None]  # from the first difference on
    replaced = (length_a == length_b) & (differ.sum(1) == 1)
    inserted = (abs(length_a - length_b) == 1) & ~(rest & (a[:, :-1] != b[:, 1:])).any(1)
    return replaced | inserted


def close_pairs(block: np.ndarray, extra: np.ndarray, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (i, j) of the same block whose words differ by one edit, each pair once; rows are sorted by block.

    ``extra`` names the letter class of which a word has one more than the
    block, -1 for none. Two words that both have a letter more in the same
    class meet in the block of their own counts instead.
    """
    codes = letter_codes(texts)
    counts = letter_counts(codes)
    squares = (counts**2).sum(1)
    edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
    waiting, held = [], 0
    for start, end in zip(edges[:-1], edges[1:]):
        for i in range(start, end - 1, TILE):
            for j in range(i, end, TILE):
                a, b = slice(i, min(i + TILE, end)), slice(j, min(j + TILE, end))
                apart = counts[a] @ counts[b].T
                apart *= -2
                apart += squares[a, None]
                apart += squares[b]
                first, second = np.nonzero(apart <= 2)
                first, second = first + i, second + j
                fit = (first < second) & ((extra[first] != extra[second]) | (extra[first] < 0))
                waiting.append((first[fit], second[fit]))
                held += len(waiting[-1][0])
                if held > PAIRS_AT_ONCE:
                    yield from _verified(waiting, codes)
                    waiting, held = [], 0
    yield from _verified(waiting, codes)


def _verified(pairs: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if pairs:
        first, second = (np.concatenate(side) for side in zip(*pairs))
        for at in range(0, len(first), PAIRS_AT_ONCE):
            i, j = first[at : at + PAIRS_AT_ONCE], second[at : at + PAIRS_AT_ONCE]
            found = one_edit(codes[i], codes[j])
            yield i[found], j[found]


def _class_counts(word: Column) -> list[Column]:
    """How many letters of each class a word has; a class holds every eighth code point."""
    letters = [chr(c) for c in (*range(97, 123), *range(192, 256))]
    return [
        F.length(word) - F.length(F.translate(word, "".join(c for c in letters if ord(c) % CLASSES == k), ""))
        for k in range(CLASSES)
    ]


def _blocks(counted: DataFrame) -> DataFrame:
    """(block, extra, word, n): each word in the block of its class counts and in those with one letter less."""
    code = F.lit(0).cast("long")
    for k, count in enumerate(_class_counts(F.col("word"))):
        code = code + F.least(count, F.lit(127)).cast("long") * F.lit(1 << (7 * k)).cast("long")
    less = [
        F.when(count > 0, F.struct((F.col("code") - F.lit(1 << (7 * k)).cast("long")).alias("block"), F.lit(k).alias("extra")))
        for k, count in enumerate(_class_counts(F.col("word")))
    ]
    own = F.struct(F.col("code").alias("block"), F.lit(-1).alias("extra"))
    placed = counted.withColumn("code", code).select("word", "n", F.explode(F.array_compact(F.array(own, *less))).alias("b"))
    return placed.select("b.block", "b.extra", "word", "n")


def neighbours(counted: DataFrame) -> DataFrame:
    """word, n_near and form (n, word) for the words of ``counted`` (word, n) that differ by one edit from another.

    ``n_near`` counts those others; ``form`` is the most frequent of them, the
    first in code-point order of equally frequent ones.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of(rows: pd.DataFrame) -> pd.DataFrame:
            texts, n = rows["word"].to_numpy(), rows["n"].to_numpy()
            order = np.lexsort((texts, -n))  # best form first
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            near, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
            for i, j in close_pairs(rows["block"].to_numpy(), rows["extra"].to_numpy(), texts.tolist()):
                near += np.bincount(i, minlength=len(near)) + np.bincount(j, minlength=len(near))
                np.minimum.at(best, i, rank[j])
                np.minimum.at(best, j, rank[i])
            some = np.flatnonzero(near)
            form = order[best[some]]
            return pd.DataFrame({"word": texts[some], "n_near": near[some], "form": texts[form], "form_n": n[form]})

        held, count = [], 0
        for rows in batches:  # sorted by block; the last one may go on in the next batch
            held.append(rows)
            count += len(rows)
            if count >= ROWS_AT_ONCE and rows["block"].iloc[0] != rows["block"].iloc[-1]:
                open_ = (rows["block"] == rows["block"].iloc[-1]).to_numpy()
                held[-1] = rows[~open_]
                yield of(pd.concat(held, ignore_index=True))
                held, count = [rows[open_]], int(open_.sum())
        if held:
            yield of(pd.concat(held, ignore_index=True))

    partial = (
        _blocks(counted)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(found, "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.least")).alias("n"), F.col("best.form").alias("word")).alias("form")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each word of ``forms`` (word, form): the word that its chain of forms ends with.

    Each round follows twice as many forms. A form is several times as
    frequent as its variant, so chains are short.
    """
    chains = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(
            chains.join(further, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "spelling",
        )
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return chains


def variants(found: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """For each distinct word of ``found`` (word): word, form, root, n, n_near and form_n.

    Words have ``min_letters`` letters and ``min_count`` occurrences (n) at
    least. The form is the most frequent word at one edit's distance, if it is
    ``ratio`` times as frequent; the root is where the chain of forms ends, or
    the word itself. Null words and words with other characters than letters
    are left out.
    """
    counted = stored(
        found.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where((F.col("n") >= min_count) & F.col("word").rlike(rf"^[{LETTERS}]+\z")),
        "spelling",
    )
    near = neighbours(counted)
    better = F.col("form.n") >= ratio * F.col("n")
    formed = stored(
        counted.join(near, "word", "left").select(
            "word",
            F.when(better, F.col("form.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(better, F.col("form.n")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
