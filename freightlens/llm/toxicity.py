"""Toxicity scores from a learned lexicon, matched with one spelling error and read in context.

``learn`` finds the terms that mark toxic documents in a bounded sample of
labelled rows. ``score`` walks a trie of those terms together with the
Levenshtein automaton of each word of a text, so misspelled terms count too.
Every match is then read in its window: in a short quotation or after a
reporting word it counts as quoted, otherwise as abuse, more so beside other
matches. A logistic curve over these sums gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import stored

SAMPLE_ROWS = 20_000  # labelled rows that a model learns from, at most
MIN_GROUPS = 4  # unrelated toxic documents that a term must occur in
MIN_PRECISION = 0.9
FUZZY_LENGTH = 5  # shorter terms must match exactly
WINDOW = 8  # words within which matches strengthen one another
QUOTED_WORDS = 30  # a quotation that is not closed within so many words is none
CACHED_WORDS = 400_000

# From the first to the last letter or digit between white space or quotation marks.
RUN = r"""[^\W_](?:[^\s"“”„«»]*[^\W_])?"""
TOKEN = re.compile(rf"""{RUN}|["“”„«»\n]""")
RUNS = re.compile(RUN)
WORD = re.compile(r"[^\W\d_]+")
# The marks that can close a quotation, by the mark that opens it; some do both, depending on the language.
CLOSED_BY = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«»"}
# Words that introduce somebody else's words, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote called quote quoted word term insult sagte schrieb nannte dit appelle mot dijo llama palabra".split()
)


class Lexicon:
    """A trie of terms, searched with the Levenshtein automaton of a word (one error)."""

    def __init__(self, terms: list[str]):
        self.terms = frozenset(terms)
        self.root: dict = {}
        self.heads: set[str] = set()
        self.tails: set[str] = set()
        for term in terms:
            if len(term) < FUZZY_LENGTH:
                continue
            node = self.root
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
            # One error leaves one half of the term as it is.
            self.heads.add(term[: len(term) // 2])
            self.tails.add(term[len(term) // 2 :])
        self.head_sizes = sorted({len(x) for x in self.heads})
        self.tail_sizes = sorted({len(x) for x in self.tails})

    def near(self, word: str) -> str | None:
        """A term at edit distance one or less from ``word``, if there is one."""
        if word in self.terms:
            return word
        if len(word) < FUZZY_LENGTH - 1 or not (
            any(word[:n] in self.heads for n in self.head_sizes) or any(word[-n:] in self.tails for n in self.tail_sizes)
        ):
            return None
        places: dict[str, int] = {}
        for i, c in enumerate(word):
            places[c] = places.get(c, 0) | 1 << i
        end = 1 << len(word)
        # Bit i of a state: the first i letters of the word are read; one state without, one with an error.
        todo = [(self.root, 1, 0b11)]
        while todo:
            node, exact, erred = todo.pop()
            for c, child in node.items():
                if c == "":
                    if (exact | erred) & end:
                        return child
                    continue
                here = places.get(c, 0)
                right = (exact & here) << 1
                wrong = (erred & here) << 1 | exact | exact << 1 | right << 1
                if right | wrong:
                    todo.append((child, right, wrong))
        return None


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    innocent: frozenset[str] = frozenset()  # ordinary words that happen to look like a term
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)  # of abuse, misspelled abuse and quotation
    bias: float = -math.inf


def _kinds(run: str, lexicon: Lexicon, innocent: frozenset[str]) -> list[tuple[str, int]]:
    """The words of a run and their kinds: 0 no match, 1 exact, 2 misspelled.

    A run whose words do not match is also read as one word, as digits and
    signs may stand for letters.
    """

    def kind(word: str) -> int:
        near = None if word in innocent else lexicon.near(word)
        return 0 if near is None else 1 if near == word else 2

    found = [(word, kind(word)) for word in WORD.findall(run)]
    if found and found[0][0] != run and not any(k for _, k in found):
        whole = kind(run)
        if whole:
            return [(run, whole)]
    return found


def _sums(text: str, lexicon: Lexicon, innocent: frozenset[str], cache: dict[str, bool]) -> tuple[float, float, float]:
    """Abuse, misspelled abuse and quotation in a text. cache: whether what stands between white space holds a match."""
    text = text.lower()
    found = False
    for part in set(text.split()):
        held = cache.get(part)
        if held is None:
            if len(cache) >= CACHED_WORDS:
                cache.clear()
            held = cache[part] = any(k for run in RUNS.findall(part) for _, k in _kinds(run, lexicon, innocent))
        found = found or held
    if not found:
        return 0.0, 0.0, 0.0
    matches: list[tuple[int, int]] = []  # place and kind
    quoted: set[int] = set()
    opened: dict[str, tuple[int, int]] = {}  # where quotations began, in letters and words, by the marks that can close them
    at, reported = 0, -WINDOW
    for m in TOKEN.finditer(text):
        token = m[0]
        if token == "\n":
            opened.clear()
        elif token in CLOSED_BY:
            before, after = text[m.start() - 1 : m.start()].strip(), text[m.end() : m.end() + 1].isalnum()
            if token in opened and (before or not after):
                begun, start = opened.pop(token)
                opened = {mark: place for mark, place in opened.items() if place[0] < begun}
                if at - start <= QUOTED_WORDS:
                    quoted.update(range(start + 1, at + 1))
            elif after or not before:
                opened |= dict.fromkeys(CLOSED_BY[token], (m.start(), at))
        else:
            plain = cache.get(token) is False
            for word, kind in ((w, 0) for w in WORD.findall(token)) if plain else _kinds(token, lexicon, innocent):
                at += 1
                if word in REPORTING:
                    reported = at
                if kind:
                    matches.append((at, kind))
                    if at - reported <= 3:
                        quoted.add(at)
    sums, last = [0.0, 0.0, 0.0], -WINDOW - 1
    for at, kind in matches:
        if at in quoted:
            sums[2] += 1
        else:
            sums[kind - 1] += 1.5 if at - last <= WINDOW else 1
        last = at
    return tuple(math.log1p(x) for x in sums)


def _measure(text: Column, model: ToxicityModel) -> Column:
    """Struct column: the three sums and the score of a text; null and empty texts have no match."""

    @F.pandas_udf("abuse double, misspelled double, quotation double, score double")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon, cache = Lexicon(model.terms), {}
        for texts in batches:
            x = np.array([_sums(t or "", lexicon, model.innocent, cache) for t in texts], dtype=float).reshape(-1, 3)
            score = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights) + model.bias, -500, 500)))
            yield pd.DataFrame({"abuse": x[:, 0], "misspelled": x[:, 1], "quotation": x[:, 2], "score": score})

    return measured(text)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and bias of a logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample_rows`` labelled ids are used, picked by a hash of the id.
    All terms found in them count; the sample bounds their number.
    Ids without a label, labels without a document and null labels are left
    out; a document labelled twice counts as toxic if one label says so.
    Without toxic and clean examples, every text scores 0.
    """
    # The picked ids are bounded, so the texts stay where they are and are filtered by a small broadcast.
    picked = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").where("text IS NOT NULL"),
        "toxicity",
    )
    # Near copies share most stretches of three words, so mostly also the least hash; a term counts once for all of them.
    stretch = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, 3))
    )
    # Runs with digits or signs inside are words too, so ordinary ones that look like a term become known.
    runs = F.regexp_extract_all(F.lower("text"), F.lit(r"""(?U)[\p{L}\p{N}](?:[^\s"“”„«»]*[\p{L}\p{N}])?"""), F.lit(0))
    mixed = F.filter(runs, lambda run: run.rlike(r"\p{L}") & run.rlike(r"[^\p{L}]"))
    counts = (
        sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}]+").alias("words"), mixed.alias("mixed"))
        .withColumn("kin", F.array_min(stretch))
        .select("toxic", "kin", F.explode(F.array_union("words", "mixed")).alias("word"))
        .where("length(word) > 2")
        .groupBy("word", "kin")
        .agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("least")).alias("good"))
    )
    counts = stored(counts, "toxicity")
    marked = (
        counts.where((F.col("bad") >= MIN_GROUPS) & (F.col("bad") >= MIN_PRECISION * (F.col("bad") + F.col("good"))))
        .orderBy(F.desc("bad"), "word")
    )
    terms = [r.word for r in marked.collect()]
    if not terms:
        return ToxicityModel()

    @F.pandas_udf("boolean")
    def resembles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for words in batches:
            yield words.map(lambda w: w not in lexicon.terms and lexicon.near(w) is not None).astype(bool)

    alike = counts.where((F.col("good") > 0) & (F.col("good") >= F.col("bad"))).where(resembles("word"))
    innocent = frozenset(r.word for r in alike.orderBy(F.desc("good"), "word").collect())
    draft = ToxicityModel(terms, innocent)
    seen = sample.select("toxic", _measure(F.col("text"), draft).alias("m")).select("toxic", "m.*").toPandas()
    y = seen["toxic"].to_numpy(float)
    if y.min() == y.max():
        return ToxicityModel()
    w = _fit(seen[["abuse", "misspelled", "quotation"]].to_numpy(), y)
    return ToxicityModel(terms, innocent, tuple(map(float, w[:3])), float(w[3]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct column (abuse, misspelled, quotation, score) for a whole text."""
    return _measure(text, model)
