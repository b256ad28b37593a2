"""Keeping the shipment fact (and reports over it) current as changes stream in.

The fact is kept as an immutable base (the starting snapshot) plus the images
of *changed shipments*. Each micro-batch appends the winning image, or a delete
marker, of every shipment that it changes, with the (changed_at, change_id)
version that produced it (see ``operators.changes``): it writes what it
changes, however many shipments changed before. After every ``FULL_EVERY``
batches the newest image of each shipment is also written out in full, so a
reader merges one full table and a bounded number of batches.

The current fact is base rows of ids without a change, plus the newest live
images. Writing a version overwrites its own folder, so a batch replayed after
a failure rewrites the same version from the same inputs: nothing is lost or
applied twice. Changes older than the stored image of an id lose the version
comparison, so late messages never overwrite newer images or resurrect a
deleted shipment. Each message counts once (see ``messages``).

After each version, registered reports take up the difference to the version
before (see ``live_reports``) and are written beside it under the same version
number; a small version log records finished versions, and readers take the
highest. Folding the changed shipments into a new table is a batch job
(``refold``), run between streams as often as reads warrant. Versions and
delete markers move along, so changes that arrive later are still compared
with them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freightlens.operators import changes as merge
from freightlens.schemas import FACT_COLUMNS
from freightlens.streaming import live_reports, messages
from freightlens.streaming.live_reports import LiveReport

LOG = "_versions"
LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType())])
ID_RANGES = 100
FULL_EVERY = 32
CHANGE_COLUMNS = ("op", "changed_at", "received_at", *FACT_COLUMNS)


def _log_version(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(version,)], LOG_SCHEMA).write.mode("append").parquet(f"{root}/{LOG}")


def _base(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(merge.VERSIONED).parquet(f"{root}/base")


def _changed(spark: SparkSession, root: str, version: int, full: int | None = None) -> DataFrame:
    """The newest image of each changed shipment as of ``version``, from the full table of version ``full`` on."""
    full = version - version % FULL_EVERY if full is None else full
    written = merge.read_version(spark, f"{root}/full", full)
    if version == full:
        return written
    later = spark.read.schema(merge.VERSIONED).parquet(
        *(merge.version_path(f"{root}/changed", v) for v in range(full + 1, version + 1))
    )
    return merge.newest_images(written.unionByName(later))


def fact_at(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The fact rows as of a finished version: base rows of unchanged ids plus live images."""
    changed = _changed(spark, root, version)
    unchanged = _base(spark, root).join(changed.select("shipment_id"), "shipment_id", "left_anti")
    return merge.visible(unchanged.select(*merge.VERSIONED.fieldNames()).unionByName(changed))


def _near(ids: DataFrame) -> Column:
    """A condition on shipment_id that holds for all ``ids`` and few others: up to ID_RANGES ranges.

    Parquet readers skip the stretches of an ordered table that lie outside of them.
    """
    low, high = ids.agg(F.min("shipment_id"), F.max("shipment_id")).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // ID_RANGES + 1
    ranges = (
        ids.filter("shipment_id IS NOT NULL")
        .groupBy(F.floor((F.col("shipment_id") - low) / width))
        .agg(F.min("shipment_id").alias("low"), F.max("shipment_id").alias("high"))
        .collect()
    )
    return reduce(or_, [F.col("shipment_id").between(r["low"], r["high"]) for r in ranges])


def _difference(spark: SparkSession, root: str, version: int) -> tuple[DataFrame, DataFrame]:
    """The fact rows that ``version`` added to the one before, and those that it removed."""
    images = merge.read_version(spark, f"{root}/changed", version)
    before = _changed(spark, root, version - 1).join(images.select("shipment_id"), "shipment_id", "left_semi")
    fresh = merge.newer_images(images, before)
    ids = fresh.select("shipment_id")
    first_changed = ids.join(before.select("shipment_id"), "shipment_id", "left_anti")
    from_base = _base(spark, root).filter(_near(first_changed)).join(first_changed, "shipment_id", "left_semi")
    replaced = before.join(ids, "shipment_id", "left_semi").unionByName(from_base)
    return merge.visible(fresh), merge.visible(replaced)


def _write_base(rows: DataFrame, root: str) -> None:
    """Writes the base in order of shipment_id, so that looking up some ids reads few parts of it.

    The row position spreads an id with very many rows over several tasks.
    """
    numbered = rows.withColumn("position", F.monotonically_increasing_id())
    ordered = numbered.repartitionByRange("shipment_id", "position").sortWithinPartitions("shipment_id")
    ordered.drop("position").write.parquet(f"{root}/base")


def init_fact_table(shipments: DataFrame, root: str, reports: dict[str, LiveReport] | None = None) -> None:
    """Writes the starting snapshot as the base, an empty changed-shipments version 0,
    and the reports of version 0."""
    spark = shipments.sparkSession
    _write_base(merge.versioned_snapshot(shipments), root)
    merge.write_version(spark.createDataFrame([], merge.VERSIONED), f"{root}/full", 0)
    live_reports.start(fact_at(spark, root, 0), root, reports or {})
    _log_version(spark, root, 0)


def refold(spark: SparkSession, root: str, new_root: str, reports: dict[str, LiveReport] | None = None) -> None:
    """Starts a fact at ``new_root`` with the live rows of ``root``'s latest version as its base.

    The changed shipments' versions and delete markers become version 0 of the
    new fact, which a stream with a new checkpoint continues. As that stream has
    not seen the earlier messages, a copy of one counts if it is newer than the
    shipment's image.
    """
    version = latest_version(spark, root)
    changed = _changed(spark, root, version)
    _write_base(merge.versioned_snapshot(fact_at(spark, root, version)), new_root)
    merge.write_version(changed, f"{new_root}/full", 0)
    live_reports.start(fact_at(spark, new_root, 0), new_root, reports or {})
    _log_version(spark, new_root, 0)


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest finished version."""
    return int(spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}").agg(F.max("version")).first()[0])


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of the latest finished version."""
    return fact_at(spark, root, latest_version(spark, root)).select(*FACT_COLUMNS)


def current_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(live_reports.report_path(root, name, latest_version(spark, root)))


def apply_batch(spark: SparkSession, root: str, reports: dict[str, LiveReport]) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function for micro-batch ``epoch``: version epoch -> epoch + 1."""

    def run(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        merge.write_version(merge.winning_images(batch), f"{root}/changed", version)
        if version % FULL_EVERY == 0:
            merge.write_version(_changed(spark, root, version, version - FULL_EVERY), f"{root}/full", version)
        if reports:
            added, removed = _difference(spark, root, version)
            live_reports.advance(added, removed, root, version, reports)
        _log_version(spark, root, version)

    return run


def start_fact_stream(stream: DataFrame, root: str, checkpoint: str, reports: dict[str, LiveReport] | None = None,
                      available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Starts merging ``stream`` into the fact at ``root``.

    ``init_fact_table`` must have written version 0. With ``available_now``
    the query consumes what has landed and stops; otherwise it runs on.
    """
    handle = apply_batch(stream.sparkSession, root, reports or {})
    return messages.start_once(stream, CHANGE_COLUMNS, f"{root}/messages", checkpoint, handle, available_now, query_name)
