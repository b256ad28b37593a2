"""Log-probabilities of texts under a subword lattice.

A word can be spelled by the pieces of an existing vocabulary in many ways. Its
lattice probability is the sum over all of them, by a forward recursion in log
space. The vocabulary's own scores give the pieces' first weights; passes over
all distinct training words then fit them to how words are built. A word seen
in training also has a path of its own, weighted by its discounted count; what
the discount takes away is what the lattice shares out, so that all words
together have probability one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from freightlens.llm.common import stored

FREQUENT_WORDS = 50_000  # whose counts every task holds
FITTING_ROUNDS = 2
WORDS_AT_ONCE = 20_000
COUNTED_AT_ONCE = 400_000  # distinct words that a task counts before it passes them on
STRETCH = 120  # bytes of a word that are looked at together; longer words are scored place by place, or fitted in stretches
PLACES_AT_ONCE = 50_000
TABLE_BITS = 19
START = b"\x00"  # stands for the mark at the start of a word
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = " "  # the token that ends a text; no word holds a blank


class Pieces:
    """Pieces of a vocabulary as bytes, found by a hash of any stretch of a word."""

    def __init__(self, pieces: list[bytes]):
        # Starts of pieces are known too, so that a stretch no piece goes on from is given up.
        self.longest = max(map(len, pieces))
        numbers = {p[:n]: -1 for p in pieces for n in range(1, len(p))} | {p: i for i, p in enumerate(pieces)}
        self.numbers = np.array(list(numbers.values()), np.int64)
        self.keys = np.array([self._hash(p) for p in numbers], np.uint64)
        # Entries whose place in a table is taken go to the next table, with other places.
        self.tables, left = [], np.arange(len(numbers))
        while len(left):
            places = self._places(self.keys[left], len(self.tables))
            first = np.unique(places, return_index=True)[1]
            held = np.full(1 << TABLE_BITS, -1, np.int32)
            held[places[first]] = left[first]
            self.tables.append(held)
            left = np.delete(left, first)

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * 1_000_003 + b + 1) % 2**64
        return h

    @staticmethod
    def _places(keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * table) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray, table: int = 0) -> np.ndarray:
        """The entry with each hash, or -1."""
        found = self.tables[table][self._places(keys, table)]
        other = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        if len(other):
            found[other] = self.find(keys[other], table + 1) if table + 1 < len(self.tables) else -1
        return found


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces and first log weights of a sentencepiece vocabulary, lower-cased, with every byte as a piece.

    Its scores rank the pieces; frequency falls about as one over the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weight: dict[bytes, float] = {bytes([b]): 1e-7 for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).encode().translate(LOWER).replace("▁".encode(), START)
            if START not in piece[1:]:
                weight[piece] = weight.get(piece, 0) + 1 / (10 - model.get_score(i))
    total = sum(weight.values())
    return list(weight), np.log(np.array(list(weight.values())) / total)


def _arcs(words: list[bytes], pieces: Pieces) -> Iterator[tuple[np.ndarray, int, list[tuple[int, int, np.ndarray, np.ndarray]]]]:
    """Stretches of one length at a time: their words, that length, and (start, end, rows, piece) of the lattice's arcs."""
    cut = [(i, (START + w)[at : at + STRETCH]) for i, w in enumerate(words) for at in range(0, len(w) + 1, STRETCH)]
    cut.sort(key=lambda x: len(x[1]))
    for size, same in groupby(cut, key=lambda x: len(x[1])):
        same = list(same)
        step = max(1, WORDS_AT_ONCE * 10 // size)
        for part in (same[at : at + step] for at in range(0, len(same), step)):
            letters = np.frombuffer(b"".join(w for _, w in part), np.uint8).reshape(-1, size).astype(np.uint64)
            arcs = []
            for start in range(size):
                rows, key = np.arange(len(part)), np.zeros(len(part), np.uint64)
                for end in range(start + 1, size + 1):
                    key = key * np.uint64(1_000_003) + letters[rows, end - 1] + np.uint64(1)
                    entry = pieces.find(key)
                    rows, key, entry = rows[entry >= 0], key[entry >= 0], entry[entry >= 0]
                    if not len(rows):
                        break
                    piece = pieces.numbers[entry]
                    if (piece >= 0).any():
                        arcs.append((start, end, rows[piece >= 0], piece[piece >= 0]))
            yield np.array([i for i, _ in part]), size, arcs


def _long_marginal(word: bytes, pieces: Pieces, weights: np.ndarray) -> float:
    """Natural log of one word's probability over all segmentations, however long it is.

    Only the places that a piece can still reach are held: as many as the
    longest piece has bytes. Their probabilities are scaled up as they shrink.
    """
    word = START + word
    ahead, scale, chance = [0.0] * (pieces.longest + 1), 0.0, np.exp(weights)
    ahead[0] = 1.0
    for at in range(0, len(word), PLACES_AT_ONCE):
        letters = np.frombuffer(word, np.uint8, min(len(word) - at, PLACES_AT_ONCE + pieces.longest), at).astype(np.uint64)
        rows = np.arange(min(len(word) - at, PLACES_AT_ONCE))
        count, key, found = len(rows), np.zeros(len(rows), np.uint64), []
        for length in range(1, pieces.longest + 1):
            fit = rows + length <= len(letters)
            rows, key = rows[fit], key[fit]
            key = key * np.uint64(1_000_003) + letters[rows + length - 1] + np.uint64(1)
            entry = pieces.find(key)
            rows, key, entry = rows[entry >= 0], key[entry >= 0], entry[entry >= 0]
            piece = pieces.numbers[entry]
            found.append((rows[piece >= 0], np.full((piece >= 0).sum(), length), chance[piece[piece >= 0]]))
        starts, lengths, chances = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(starts, kind="stable")
        edges = np.searchsorted(starts[order], np.arange(count + 1)).tolist()
        lengths, chances = lengths[order].tolist(), chances[order].tolist()
        for start, end in zip(edges, edges[1:]):
            here = ahead[0]
            if here < 1e-50:
                ahead = [a / here for a in ahead]
                scale, here = scale + np.log(here), 1.0
            for i in range(start, end):
                ahead[lengths[i]] += here * chances[i]
            ahead = [*ahead[1:], 0.0]
    return float(np.log(ahead[0]) + scale)


def log_marginals(words: list[bytes], pieces: Pieces, weights: np.ndarray, usage: np.ndarray | None = None) -> np.ndarray:
    """Natural log of each word's probability over all segmentations.

    Adds the pieces' expected numbers to ``usage``, if given. For that alone,
    words over STRETCH bytes are spelled in stretches that no piece crosses.
    """
    out = np.zeros(len(words))
    if usage is None:
        long = [i for i, word in enumerate(words) if len(word) >= STRETCH]
        for i in long:
            out[i] = _long_marginal(words[i], pieces, weights)
        if long:
            short = np.setdiff1d(np.arange(len(words)), long)
            out[short] = log_marginals([words[i] for i in short], pieces, weights)
            return out
    for places, size, arcs in _arcs(words, pieces):
        forward = np.full((size + 1, len(places)), -np.inf)
        forward[0] = 0
        for start, end, rows, piece in arcs:  # by their start, so what leads to it is complete
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + weights[piece])
        np.add.at(out, places, forward[size])
        if usage is not None:
            backward = np.full_like(forward, -np.inf)
            backward[size] = 0
            for start, end, rows, piece in reversed(arcs):
                onward = weights[piece] + backward[end, rows]
                backward[start, rows] = np.logaddexp(backward[start, rows], onward)
                np.add.at(usage, piece, np.exp(forward[start, rows] + onward - forward[size, rows]))
    return out


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame  # word and count of all training tokens, END among them
    tokens: int
    distinct: int
    discount: float
    pieces: list[bytes]
    weights: np.ndarray
    frequent: dict[str, int]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def count_words(docs: DataFrame) -> DataFrame:
    """word and count over all texts; each text also has one END."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "count"]
            )

        found: Counter = Counter()
        for texts in batches:
            for text in texts.column(0):
                found.update(_words(text.as_py()))
                found[END.encode()] += 1
                if len(found) >= COUNTED_AT_ONCE:
                    yield batch(found)
                    found = Counter()
        yield batch(found)

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def learn(docs: DataFrame, vocabulary_path: str, rounds: int = FITTING_ROUNDS) -> LanguageModel:
    """A model of all ``docs`` (text). Null texts are empty; without documents only the lattice counts."""
    counts = stored(count_words(docs), "language_model")
    once, twice = (F.count(F.when(F.col("count") == n, 1)) for n in (1, 2))
    tokens, distinct, n1, n2 = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), once, twice).first()
    names, weights = vocabulary(vocabulary_path)

    for _ in range(rounds):
        now = weights

        def use(batches: Iterator[pd.DataFrame], now: np.ndarray = now) -> Iterator[pd.DataFrame]:
            pieces, usage = Pieces(names), np.zeros(len(names))
            for words in batches:
                log_marginals([w.encode() for w in words["word"]], pieces, now, usage)
            used = np.flatnonzero(usage)
            yield pd.DataFrame({"piece": used, "usage": usage[used]})

        usage = np.full(len(names), 0.01)
        used = counts.where(F.col("word") != END).select("word").mapInPandas(use, "piece int, usage double")
        for row in used.groupBy("piece").agg(F.sum("usage").alias("usage")).collect():
            usage[row.piece] += row.usage
        weights = np.log(usage / usage.sum())
    frequent = {r["word"]: r["count"] for r in counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()}
    return LanguageModel(counts, tokens, distinct, n1 / (n1 + 2 * n2) if n1 else 0.5, names, weights, frequent)


def _logs(model: LanguageModel, count: Column, lattice: Column) -> tuple[Column, Column]:
    """log10 of a word's add-one and lattice probabilities, from its count and the natural log of its lattice probability."""
    base = F.log10((count + 1) / F.lit(float(model.tokens + model.distinct + 1)))
    if not model.tokens:
        return base, lattice / F.log(F.lit(10.0))
    shared = F.log(F.lit(model.discount * model.distinct / model.tokens)) + lattice
    own = F.when(count > 0, F.log((count - model.discount) / model.tokens))
    top = F.greatest(own, shared)  # greatest skips null
    return base, (top + F.log(F.coalesce(F.exp(own - top), F.lit(0.0)) + F.exp(shared - top))) / F.log(F.lit(10.0))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of each row of ``docs`` (doc_id, text).

    Frequent words are summed where the text is; only rarer ones are joined
    with the counts. A null or empty text is its END alone.
    """
    spark, names, weights, frequent = docs.sparkSession, model.pieces, model.weights, model.frequent
    words = list(frequent)
    pieces = Pieces(names)
    lattice = log_marginals([w.encode() for w in words], pieces, weights) if words else []
    known = spark.createDataFrame(
        pd.DataFrame({"word": words, "count": [frequent[w] for w in words], "lattice": lattice}), "word string, count long, lattice double"
    )
    known = known.withColumn("lattice", F.when(F.col("word") == END, -float("inf")).otherwise(F.col("lattice")))
    logs = {r["word"].encode(): (r["b"], r["s"]) for r in known.select("word", *(
        c.alias(n) for c, n in zip(_logs(model, F.col("count"), F.col("lattice")), "bs"))).collect()}
    shared = spark.sparkContext.broadcast(logs)
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, pieces = shared.value, Pieces(names)
        schema = ["row", "doc_id", "word", "times", "lattice", "n_tokens", "n_known", "base", "score"]
        types = [pa.int64(), id_type, pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in batches:
            found: list[tuple] = []
            rare: dict[bytes, int] = {}
            rest: tuple[list, list, list] = ([], [], [])
            for row, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                tokens = _words(text.as_py())
                counts = Counter(tokens)
                counts[END.encode()] = 1
                n = base = total = 0
                for word, times in counts.items():
                    log = logs.get(word)
                    if log:
                        n, base, total = n + times, base + times * log[0], total + times * log[1]
                    else:
                        for column, value in zip(rest, (row, rare.setdefault(word, len(rare)), times)):
                            column.append(value)
                found.append((row, len(tokens) + 1, n, base, total))
            columns = [list(c) for c in zip(*found)]
            none = [None] * len(found)
            sums = [pa.array(c, t) for c, t in zip([none, none, none, *columns[1:]], types[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *sums], schema)
            words = list(rare)
            marginals, at = log_marginals(words, pieces, weights), np.array(rest[1], np.int64)
            none = [None] * len(at)
            text = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(at))
            arrays = [pa.array(rest[0], pa.int64()), pa.array(none, id_type), text, pa.array(rest[2], pa.int64()), pa.array(marginals[at] if len(at) else [], pa.float64())]
            yield pa.RecordBatch.from_arrays([*arrays, *(pa.array(none, t) for t in types[5:])], schema)

    # Row numbers tell apart rows that repeat an id.
    parts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            split, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, times long, lattice double, n_tokens long, n_known long, base double, score double"
        ),
        "language_model",
    )
    base, total = _logs(model, F.coalesce("count", F.lit(0)), F.col("lattice"))
    rare = parts.where("word IS NOT NULL").join(model.counts, "word", "left").select(
        "row", F.lit(None).alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("count") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * base).alias("base"), (F.col("times") * total).alias("score"),
    )
    sums = parts.where("word IS NULL").select("row", "doc_id", "n_tokens", "n_known", "base", "score").unionByName(rare)
    totals = {"n_tokens": "n_tokens", "n_known": "n_known", "base": "base_score", "score": "score"}
    return sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(n) for c, n in totals.items())).drop("row")


def piece_vocabulary_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
