"""Near-duplicate groups by SimHash, with a self-join over binary tries.

Texts become 64-bit fingerprints. To find all pairs within a few differing
bits, the 64 bits are cut into blocks: two fingerprints that differ in ``k``
bits agree on all but ``k`` of the blocks. For every choice of agreeing blocks
the fingerprints that share them meet in one group, and a binary trie over the
remaining bits is joined with itself: pairs of trie nodes are walked together,
their differing bits added up, and a pair is dropped as soon as it exceeds the
bit budget. Equal fingerprints are merged first, so a group holds each
remaining bit pattern at most once, however often a text was copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import free_name, stored
from freightlens.llm.components import components, stars

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PAIRS_AT_ONCE = 1_000_000
LANES = np.uint64(0x0101010101010101)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z, other bytes unchanged


def bits_in_most(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of ``hashes`` (unsigned 64-bit)."""
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    rows = padded.reshape(-1, 255)  # a lane of eight bits holds 255 ones at most
    out = 0
    for k in range(8):
        lanes = ((rows >> np.uint64(k)) & LANES).sum(axis=1, dtype=np.uint64)
        ones = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        out |= sum(1 << (8 * i + k) for i in range(8) if 2 * ones[i] > n)
    return out


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: lower-cased A-Z, words between ASCII white space, all shingles with repeats.

    A text of fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return bits_in_most(np.array([digest(join(s), SEED) for s in shingles], np.uint64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _blocks(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``count`` blocks that cover 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _gather(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The bits of some blocks side by side."""
    out = np.zeros(len(values), np.uint64)
    for low, width in blocks:
        out = out << np.uint64(width) | values >> np.uint64(low) & np.uint64((1 << width) - 1)
    return out


def trie_join(group: np.ndarray, rest: np.ndarray, width: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of all pairs of one group whose ``rest`` differ in at most ``max_bits`` bits.

    Rows are sorted by (group, rest) and distinct. A trie node is a stretch of
    rows that agree on the leading bits; its children start at the first 1.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(group)]
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    todo = [(width, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        depth, a0, a1, b0, b1, differ = todo.pop()
        if len(a0) > PAIRS_AT_ONCE:
            cut = len(a0) // 2
            todo += [(depth, *(x[s] for x in (a0, a1, b0, b1, differ))) for s in (slice(cut), slice(cut, None))]
            continue
        if depth == 0:
            if len(a0):
                yield a0, b0
            continue
        if depth not in ones:
            ones[depth] = np.r_[0, np.cumsum(rest >> np.uint64(depth - 1) & np.uint64(1), dtype=np.int64)]
        count = ones[depth]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        parts = [
            (a0, am, b0, bm, differ),
            (am, a1, bm, b1, differ),
            (a0, am, bm, b1, differ + 1),
            *([tuple(x[~same] for x in (am, a1, b0, bm, differ + 1))]),
        ]
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*parts))
        keep = (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        todo.append((depth - 1, *(x[keep] for x in (a0, a1, b0, b1, differ))))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` within ``max_bits`` of one another.

    Each task returns one link per fingerprint at most: enough to connect the
    same fingerprints as all of its pairs would.
    """
    blocks = _blocks(max_bits + 4)
    shared = list(combinations(range(len(blocks)), len(blocks) - max_bits))

    def key(chosen: tuple[int, ...]) -> Column:
        mask = sum(((1 << blocks[i][1]) - 1) << blocks[i][0] for i in chosen)
        return F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))

    keyed = prints.select(
        "fp", F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), key(c).alias("key")) for i, c in enumerate(shared)))).alias("k")
    ).select("fp", "k.choice", "k.key")

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for choice, part in rows.groupby("choice"):
                free = [b for i, b in enumerate(blocks) if i not in shared[choice]]
                fp = part["fp"].to_numpy()
                group, rest = part["key"].to_numpy(), _gather(fp.view(np.uint64), free)
                order = np.lexsort((rest, group))
                group, rest, fp = group[order], rest[order], fp[order]
                for i, j in trie_join(group, rest, sum(w for _, w in free), max_bits):
                    node, root = stars(fp[i], fp[j])
                    yield pd.DataFrame({"a": node, "b": root})

        held = None
        for rows in batches:  # sorted by (choice, key); the last group may go on in the next batch
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = held.iloc[-1]
            open_ = (held["choice"] == last["choice"]) & (held["key"] == last["key"])
            yield from found(held[~open_])
            held = held[open_]
        if held is not None:
            yield from found(held)

    by = ("choice", "key")
    return keyed.repartition(*by).sortWithinPartitions(*by).mapInPandas(joined, "a long, b long")


def _roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root) for each distinct ``fp`` of ``prints``; linked fingerprints have one root."""
    distinct = stored(prints.select("fp").distinct(), "simhash")
    found = components(links(distinct, max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(found, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id linked, directly or over others) for each row of ``docs``.

    Repeated rows and ids each keep their row. A null id is the component_id
    only where a group has no other id.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    of = stored(first.join(_roots(first, max_bits), "fp"), "simhash")
    least = of.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(of.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one of the smallest doc_id, all columns as they were."""
    row = free_name(docs, "row_of_doc")
    # The stored copy fixes the row numbers, which tell apart rows that share an id.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(row).alias("row"))
    prints = stored(numbered.select(order.alias("at"), fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash")
    first = prints.groupBy("fp").agg(F.min("at").alias("at"))
    kept = first.join(_roots(first, max_bits), "fp").groupBy("root").agg(F.min("at").alias("at"))
    return numbered.join(kept.select(F.col("at.row").alias(row)), row, "left_semi").drop(row)
