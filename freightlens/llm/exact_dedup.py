"""Exact deduplication in two passes around a Bloom filter.

The first pass reads every text's digest and notes which filter slots two or
more rows hit. In the second pass a row whose slots are not all noted cannot
have a copy and goes straight through; only the others are shuffled and
grouped by digest.

A filter has room for a bounded number of rows. A larger table is worked
through range by range of the digest, each with a filter of its own, so that no
filter fills up.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import free_name, stored

SLOTS_PER_ROW = 16
MAX_FILTER_BITS = 2**31  # 256 MB, for 134 million rows
BUCKET_BITS = 32_768  # of one value of bitmap_construct_agg


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, in hex; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered.cast("binary"), 256)


def _slots(digest: Column, bits: int) -> list[Column]:
    """Two slots of a digest, from separate stretches of its hex digits."""
    return [F.conv(F.substring(digest, at, 12), 16, 10).cast("long") % bits for at in (1, 13)]


def _range_of(digest: Column, ranges: int) -> Column:
    """The range that a digest lies in, from hex digits that the slots leave out."""
    return (F.conv(F.substring(digest, 25, 12), 16, 10).cast("long") % ranges).cast("int")


def by_range(df: DataFrame, digest: str, rows: int) -> list[DataFrame]:
    """``df`` cut by its column ``digest`` into parts of about as many of ``rows`` as a filter has room for.

    A table that fits one filter is one part and stays where it is. A larger
    one is written once, in a folder for each part.
    """
    ranges = -(-rows * SLOTS_PER_ROW // MAX_FILTER_BITS)
    if ranges <= 1:
        return [df]
    name = free_name(df, "digest_range")
    cut = stored(df.withColumn(name, _range_of(F.col(digest), ranges)), "exact_dedup", name)
    return [cut.where(F.col(name) == n).drop(name) for n in range(ranges)]


def possibly_repeated(digests: DataFrame, max_bits: int = MAX_FILTER_BITS) -> Column:
    """A condition on ``digest`` that holds for every repeated digest and few others.

    ``digests`` has the column ``digest``, one row per row of the data.
    """
    rows = digests.count()
    bits = min(max_bits, 1 << max(15, (rows * SLOTS_PER_ROW - 1).bit_length()))
    noted = (
        digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
        .groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(F.expr("slot div 32768").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bitmap"))
    )
    filled = np.zeros((bits // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in noted.toLocalIterator():
        filled[row.bucket] = np.frombuffer(row.bitmap, np.uint8)
    shared = digests.sparkSession.sparkContext.broadcast(filled.ravel())

    @F.pandas_udf("boolean")
    def noted_all(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for slots in batches:
            hit = [shared.value[s.to_numpy() >> 3] >> (s.to_numpy() & 7).astype(np.uint8) & 1 for s in slots]
            yield pd.Series((hit[0] & hit[1]).astype(bool))

    return noted_all(*_slots(F.col("digest"), bits))


def exact_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the group of equal texts and the row that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. The row with
    the largest doc_id stays, a null id only if there is no other; of rows
    that repeat that id, one stays.
    """
    digests = stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "exact_dedup",
    )
    parts = by_range(digests, "digest", digests.count())
    return reduce(DataFrame.unionByName, [_groups(part) for part in parts]).withColumnRenamed("digest", "text_sha256")


def _groups(digests: DataFrame) -> DataFrame:
    """``exact_groups`` of rows (doc_id, digest, row) that one filter has room for."""
    repeated = possibly_repeated(digests)
    single = digests.where(~repeated).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    several = digests.where(repeated)
    groups = several.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
    # Joined from its stored copy, so that Spark can broadcast it or split the rows of a very large group over tasks.
    groups = stored(groups, "exact_dedup")
    several = several.join(groups, "digest").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "digest",
    )
    return single.unionByName(several)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies, all columns as they were.

    Rows without a possible copy are passed on where they are. The others are
    grouped by digest, reduced to the row with the largest doc_id before the
    shuffle already, so a text with very many copies stays small.
    """
    name, mark = free_name(docs, "digest_of_text"), free_name(docs, "is_repeated")
    slim = stored(docs.select(text_digest(F.col("text")).alias("digest")), "exact_dedup")
    rows = slim.count()
    kept = []
    for part, digests in zip(by_range(docs.withColumn(name, text_digest(F.col("text"))), name, rows), by_range(slim, "digest", rows)):
        marked = part.select(F.struct(*docs.columns).alias("doc"), F.col(name).alias("digest"))
        marked = marked.withColumn(mark, possibly_repeated(digests))
        several = marked.where(mark).groupBy("digest").agg(
            F.max_by("doc", F.struct(F.col("doc.doc_id").isNotNull(), "doc.doc_id")).alias("doc")
        )
        kept += [marked.where(~F.col(mark)).select("doc.*"), several.select("doc.*")]
    return reduce(DataFrame.unionByName, kept)
