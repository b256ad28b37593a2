"""Cutting a table into shards of equal bytes by histogram sort.

Rows get a place in a shuffled order that depends on their content. The shards
are consecutive stretches of it, so they are fixed by the places between them.
To find those, the bytes below some candidate places are counted exactly, in
all partitions at once; the candidates around each wanted boundary then close
in on it, until it is met within a tolerance or falls inside a single row. Only
after that do the rows move, once, each straight to its stretch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import free_name, stored

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
TOLERANCE = 0.001  # of a shard's bytes
CANDIDATES = 63  # for each boundary and count
STRETCH_BYTES = 64 << 20  # that one task sorts at a time, at most
STRETCHES = 8  # of each shard, at least
LENGTH_BYTES = 8  # stored with each record
TIE_BITS = 24


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, null having none, and of its length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + LENGTH_BYTES


def _stretch_of(places: Sequence[int], place: Column) -> Column:
    """How many of the sorted ``places`` are not above ``place``."""
    bounds = np.array(places, np.int64)

    @F.pandas_udf("long")
    def stretch(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, at.to_numpy(), side="right"))

    return stretch(place)


def _below(places: Sequence[int], rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows below each of the sorted ``places``; ``rows`` has the columns place and size.

    Each task adds up its own rows, so the driver gets one number per place.
    """
    bounds = np.array(places, np.int64)

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, count = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(bounds, batch["place"].to_numpy(), side="right")
            np.add.at(size, at, batch["size"].to_numpy())
            np.add.at(count, at, 1)
        found = np.flatnonzero(count)
        yield pd.DataFrame({"at": found, "size": size[found], "rows": count[found]})

    totals = rows.mapInPandas(histogram, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows"))
    sums = np.zeros((2, len(bounds) + 1), np.int64)
    for at, size, count in totals.collect():
        sums[:, at] = size, count
    return tuple(sums.cumsum(axis=1)[:, :-1])


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE, candidates: int = CANDIDATES) -> list[int]:
    """The places at which the second to last shard begin; ``rows`` has the columns place and size.

    A boundary that falls inside a row moves to the nearer of its ends.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    count = rows.count()
    allowed = tolerance * total / shards
    # For each boundary: two places around it, and the bytes and rows below each.
    around = [[(LOWEST, 0, 0), (HIGHEST, total, count)] for _ in range(shards - 1)]
    wanted = [total * (i + 1) / shards for i in range(shards - 1)]

    def near(i: int) -> tuple[int, int, int]:
        return min(around[i], key=lambda end: abs(end[1] - wanted[i]))

    while True:
        open_ = [
            i for i, (low, high) in enumerate(around)
            if abs(near(i)[1] - wanted[i]) > allowed and high[2] - low[2] > 1 and high[0] - low[0] > 1
        ]
        if not open_:
            return sorted(near(i)[0] for i in range(shards - 1))
        tried = sorted({
            low[0] + (high[0] - low[0]) * k // (candidates + 1)
            for low, high in (around[i] for i in open_)
            for k in range(1, candidates + 1)
        })
        counted = [(place, int(size), int(n)) for place, size, n in zip(tried, *_below(tried, rows))]
        for i in open_:
            low, high = around[i]
            inside = [c for c in counted if low[0] <= c[0] <= high[0]]
            around[i] = [
                max([low, *(c for c in inside if c[1] <= wanted[i])]),
                min([high, *(c for c in inside if c[1] > wanted[i])]),
            ]


def sharded(docs: DataFrame, shards: int, size: Column | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with their ``shard``, from 0, and their ``slot`` there, from 0 without gaps.

    Shards are equal in bytes (``size``, by default those of the text and its
    length) within the tolerance and half a row at each end. All columns stay;
    earlier ones named shard or slot are replaced. Null and empty texts count
    their length only. Repeated rows each keep their row and may be dealt to
    several shards, so even a text that fills half of the table is no obstacle.
    """
    docs = docs.drop("shard", "slot")
    row, place, weight, stretch, first = (
        free_name(docs, n) for n in ("row_of_doc", "place_of_doc", "bytes_of_doc", "stretch_of_doc", "first_of_stretch")
    )
    # The leading bits come from the content. Equal rows differ in the last ones, taken from their number.
    ties = (1 << TIE_BITS) - 1
    by_content = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(~ties).cast("long"))
    by_row = F.xxhash64(row).bitwiseAND(F.lit(ties).cast("long"))
    # The stored copy fixes the numbers of the rows, and later counts read two of its columns only.
    numbered = stored(
        docs.withColumn(row, F.monotonically_increasing_id())
        .withColumn(place, by_content.bitwiseOR(by_row))
        .withColumn(weight, record_bytes(F.col("text")) if size is None else size)
        .drop(row),
        "sharding",
    )
    slim = numbered.select(F.col(place).alias("place"), F.col(weight).alias("size"))
    starts = [LOWEST, *splitters(slim, shards, tolerance)]
    # Each shard is sorted in stretches that one task holds, of equal width and so of about equal size.
    total = slim.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(STRETCHES, 1 + total // shards // STRETCH_BYTES)
    ends = [*starts[1:], HIGHEST]
    cuts = [a + (b - a) * k // parts for a, b in zip(starts, ends) for k in range(parts)]
    at = _stretch_of(cuts[1:], F.col(place))
    shard = F.floor(F.col(stretch) / parts).cast("int")
    earlier = Window.partitionBy("shard").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    before = stored(
        numbered.select(at.alias(stretch)).groupBy(stretch).count()
        .withColumn("shard", shard)
        .select(stretch, "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(first)),
        "sharding",
    )
    inside = Window.partitionBy(stretch).orderBy(place)
    return (
        numbered.withColumn(stretch, at)
        .withColumn("slot", F.row_number().over(inside).cast("long") - 1)
        .join(before, stretch)
        .withColumn("slot", F.col("slot") + F.col(first))
        .select(*docs.columns, "shard", "slot")
    )
