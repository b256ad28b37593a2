"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; every other one stays whole. Which
pieces share a sequence is searched by a grouping genetic algorithm: a
candidate is a set of sequences, and a child takes whole well-filled sequences
from one parent, drops the other parent's sequences that hold the same
documents, and puts what those lose where it fits best, if need be in place of
a shorter piece. The first candidate is the better of best-fit packing and of
sequences built from pieces and pairs that fill them up. A shard is a stretch of
the input, so sequences keep the mixture and, by their numbers, the order of the
documents; several islands evolve each shard apart, and after each epoch the
best candidate of a shard migrates to all of its islands.
"""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm.common import stored

LENGTH = 2048
END_ID = 0
SHARD_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
PATIENCE = 8  # generations without a better candidate after which an epoch ends
POPULATION = 6
MOST_TASKS = 10_000
CACHED_WORDS = 300_000

# How the lower-casing word vocabulary splits a text: clitics, runs of letters, single digits, runs of other signs.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN = re.compile(r"[!-~¡-¬®-ÿ]+")  # characters that lower-casing and normalising treat one by one


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable ones themselves, then U+0100 onwards."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class Memo(dict):
    """What ``find`` gives for a key, remembered for up to ``most`` keys."""

    def __init__(self, find: Callable[[Any], bytes], most: int = CACHED_WORDS):
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key: Any) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.find(key)
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of whole texts, remembered per word.

    No token spans white space in this vocabulary, so the ids of a text are
    those of its words in a row. Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.letters = dict(enumerate(_byte_letters()))
        self.words, self.parts = Memo(self._word), Memo(self._part)

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.model.tokenize(spelled)])

    def _word(self, raw: bytes) -> bytes:
        if raw.isalpha():  # ASCII letters only
            return self.parts[raw.lower().decode()]
        word = raw.decode()
        if not PLAIN.fullmatch(word) or "<|" in word:
            return _packed(self.whole.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        return self.parts[word] if word.isalpha() else b"".join(map(self.parts.__getitem__, PARTS.findall(word)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null has none."""
        return b"".join(map(self.words.__getitem__, (text or "").encode("utf-8", "replace").split()))


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its remembered words for a worker process's next tasks."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``length``.

    ``tokenizer`` is the path of the word vocabulary's file, the same on all
    machines. Returns doc_id, piece, start, length, ids_crc32 and, with
    ``keep_ids``, the ids themselves as bytes. Null texts are empty and have
    one piece, the end id.
    """
    columns = ["piece int", "start long", "length long", "ids_crc32 long"] + ["ids binary"] * keep_ids
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows: list[list] = [[] for _ in range(6)]
            for i, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    for column, value in zip(rows, (i, n, at // 4, len(part) // 4, zlib.crc32(part), part)):
                        column.append(value)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())[: len(columns)]
            arrays = [batch.column(0).take(pa.array(rows[0], pa.int32())), *map(pa.array, rows[1 : 1 + len(columns)], types)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *(c.split()[0] for c in columns)])

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join([f"doc_id {doc_type}", *columns]))


Bins = list[list[int]]


def best_fit(bins: Bins, sizes: list[int], loose: list[int], length: int) -> Bins:
    """``bins`` with each of ``loose``, longest first, put where it leaves the least room."""
    room = sorted((length - sum(sizes[i] for i in b), n) for n, b in enumerate(bins))
    bins = [list(b) for b in bins]
    for i in sorted(loose, key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i], -1))
        if at == len(room):
            bins.append([i])
            insort(room, (length - sizes[i], len(bins) - 1))
        else:
            left, n = room.pop(at)
            bins[n].append(i)
            insort(room, (left - sizes[i], n))
    return bins


def well_fitting(sizes: list[int], length: int) -> Bins:
    """Sequences of the longest piece left and the single pieces or pairs that fill it best."""
    left: dict[int, list[int]] = {}
    for i, size in enumerate(sizes):
        left.setdefault(size, []).append(i)
    # Bit s of one number, and bit length - s of the other, say that a piece of size s is left.
    up, down = (sum(1 << n for n in places) for places in (left, [length - s for s in left]))
    bins: Bins = []
    while up:
        room, inside, found = length, [], [up.bit_length() - 1]
        while found:
            for size in found:
                inside.append(left[size].pop())
                room -= size
                if not left[size]:
                    up ^= 1 << size
                    down ^= 1 << length - size
            found = []
            longest, shortest = up.bit_length() - 1, (up & -up).bit_length() - 1
            for total in range(min(room, 2 * longest), max(shortest, 1) - 1, -1):
                if up >> total & 1:
                    found = [total]
                    break
                pairs = up & down >> length - total
                if total % 2 == 0 and pairs >> total // 2 & 1 and len(left[total // 2]) < 2:
                    pairs ^= 1 << total // 2
                if pairs:
                    longer = pairs.bit_length() - 1
                    found = [longer, total - longer]
                    break
        bins.append(inside)
    return bins


def swapped(bins: Bins, sizes: list[int], loose: list[int], length: int) -> tuple[Bins, list[int]]:
    """``bins`` with pieces replaced by longer ones of ``loose`` that fill them better, and what is loose then."""
    waiting, done = sorted((sizes[i], i) for i in loose), []
    for b in bins:
        b, room = list(b), length - sum(sizes[i] for i in b)
        for n, i in enumerate(b):
            if not room or not waiting:
                break
            at = bisect_left(waiting, (sizes[i] + room + 1, -1)) - 1
            if at >= 0 and waiting[at][0] > sizes[i]:
                size, b[n] = waiting.pop(at)
                room -= size - sizes[i]
                insort(waiting, (sizes[i], i))
        done.append(b)
    return done, [i for _, i in waiting]


def crossover(giver: Bins, taker: Bins, sizes: list[int], length: int, rng: random.Random) -> Bins:
    """``taker`` with some well-filled sequences of ``giver`` in place of those that held their documents."""
    fill = [sum(sizes[i] for i in b) for b in giver]
    middle = sorted(fill)[len(fill) // 2]
    injected = [b for b, f in zip(giver, fill) if f >= middle and rng.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept, loose = [], []
    for b in taker:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            loose += [i for i in b if i not in taken]
    bins, loose = swapped(injected + kept, sizes, loose, length)
    return best_fit(bins, sizes, loose, length)


def fitness(bins: Bins, sizes: list[int]) -> tuple[int, int]:
    """Fewer sequences are better, then unevenly filled ones."""
    return -len(bins), sum(sum(sizes[i] for i in b) ** 2 for b in bins)


def evolve(sizes: list[int], elite: list[int] | None, length: int, seed: int, patience: int = PATIENCE) -> list[int]:
    """The sequence number of each size in the best candidate found, starting from ``elite`` if given."""
    least, rng, everything = -(-sum(sizes) // length), random.Random(seed), range(len(sizes))
    if elite is None:
        start = max(best_fit([], sizes, list(everything), length), well_fitting(sizes, length), key=lambda b: fitness(b, sizes))
    else:
        start = [[] for _ in range(max(elite, default=-1) + 1)]
        for i, n in enumerate(elite):
            start[n].append(i)
    population = [start]
    while len(start) > least and len(population) < POPULATION:
        # Other candidates keep a random half of the sequences and refill the rest in another order.
        kept = [b for b in start if rng.random() < 0.5]
        inside = {i for b in kept for i in b}
        loose = [i for i in everything if i not in inside]
        rng.shuffle(loose)
        head = best_fit(kept, sizes, loose[: len(loose) // 2], length)
        population.append(best_fit(head, sizes, loose[len(loose) // 2 :], length))
    population.sort(key=lambda b: fitness(b, sizes), reverse=True)
    best, idle = fitness(population[0], sizes), 0
    while idle < patience and len(population[0]) > least and len(population) > 1:
        giver, taker = rng.sample(population, 2)
        population[-1] = crossover(giver, taker, sizes, length, rng)
        population.sort(key=lambda b: fitness(b, sizes), reverse=True)
        now = fitness(population[0], sizes)
        best, idle = now, 0 if now[0] > best[0] else idle + 1
    number = [0] * len(sizes)
    for n, b in enumerate(population[0]):
        for i in b:
            number[i] = n
    return number


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (with a column length, 1 to ``length``) with sequence_id and offset.

    Full pieces are sequences of their own. Offsets leave no gap. An empty
    table stays empty.
    """
    # The stored row numbers tell apart pieces of repeated documents. Their high bits number the stretches of the input.
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "packing")
    short = numbered.where(F.col("length") < length).select("row", "length", F.shiftright("row", 33).alias("stretch"))
    count = short.count()
    shards = max(1, -(-count // SHARD_PIECES))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = short.groupBy("stretch").agg(F.count("*").alias("n"), F.max(F.col("row") % 2**33).alias("last"))
    starts = starts.select("stretch", "n", "last", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # A piece's place among the short ones, as if the full ones were spread evenly.
    place = F.col("before") + F.floor((F.col("row") % 2**33) * F.col("n") / (F.col("last") + 1))
    groups = (
        short.join(starts, "stretch")
        .groupBy(F.floor(place * shards / max(count, 1)).alias("shard"))
        .agg(F.array_sort(F.collect_list(F.struct("length", "row"))).alias("p"))
        .select("shard", F.col("p.length").alias("sizes"), F.col("p.row").alias("rows"), F.lit(None).cast("array<int>").alias("elite"))
    )
    groups = stored(groups, "packing")

    def islands(epoch: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for r in batch.itertuples():
                    sizes = r.sizes.tolist()
                    elite = None if r.elite is None else list(r.elite)
                    elite = evolve(sizes, elite, length, hash((int(r.shard), int(r.island), epoch)))
                    found.append((r.shard, elite, max(elite) + 1))
                yield pd.DataFrame(found, columns=["shard", "elite", "bins"])

        return run

    for epoch in range(EPOCHS):
        # Each row is one island's work on one shard.
        spread = groups.drop("rows").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        spread = spread.repartition(min(shards * ISLANDS, MOST_TASKS), "shard", "island")
        elites = spread.mapInPandas(islands(epoch), "shard long, elite array<int>, bins int")
        best = elites.groupBy("shard").agg(F.min_by("elite", F.struct("bins", "elite")).alias("elite"))
        groups = stored(groups.drop("elite").join(best, "shard"), "packing")
    placed = (
        groups.select("shard", F.explode(F.arrays_zip("sizes", "rows", "elite")).alias("p"))
        .groupBy("shard", "p.elite")
        .agg(F.collect_list(F.struct("p.rows", "p.sizes")).alias("inside"))
        # Even ids are packed sequences, odd ones full pieces. A shard has fewer sequences than 2^31.
        .withColumn("sequence_id", (F.col("shard") * 2**31 + F.col("elite")) * 2)
        .select("sequence_id", "inside", F.posexplode("inside").alias("at", "piece"))
        .select(
            F.col("piece.rows").alias("row"),
            "sequence_id",
            F.aggregate(F.slice("inside", 1, F.col("at")), F.lit(0).cast("long"), lambda a, x: a + x["sizes"]).alias("offset"),
        )
    )
    full = numbered.where(F.col("length") >= length)
    full = full.withColumn("sequence_id", F.col("row") * 2 + 1).withColumn("offset", F.lit(0).cast("long"))
    return numbered.join(placed, "row").unionByName(full).drop("row")


def tokenizer_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
