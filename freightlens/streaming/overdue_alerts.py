"""Alerts on overdue shipments, raised and corrected as changes stream in.

The feed's clock is the latest ``changed_at`` of its messages. Each micro-batch
moves it on and looks again at two kinds of shipments: those with new messages,
and those with a state that becomes overdue between the old clock and the new
one. No other alert can differ, so a shipment is reported without a message of
its own, and the whole fact is never read again.

A batch appends the alerts that are new, differ from before or are withdrawn,
because a late change showed that the shipment was not overdue. An unchanged
alert is not repeated. A version is finished once its clock is written; a
replayed batch starts from the version before and writes the same again. Every
``FULL_EVERY`` versions all current alerts are also written in full, which
bounds what a reader merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.operators.changes import latest_version, version_path
from freightlens.operators.overdue import OVERDUE, STATE_COLUMNS, WATCHED, overdue_shipments, watched_shipments, with_overdue_at
from freightlens.streaming import messages

FULL_EVERY = 32
ALERTS = f"{OVERDUE}, withdrawn boolean, version long"
CLOCK = "clock long"  # microseconds since 1970, so that no session time zone matters


def _write_clock(spark: SparkSession, root: str, version: int, clock: int | None) -> None:
    spark.createDataFrame([(clock,)], CLOCK).coalesce(1).write.mode("overwrite").parquet(version_path(f"{root}/clock", version))


def _clock(spark: SparkSession, root: str, version: int) -> int | None:
    return spark.read.schema(CLOCK).parquet(version_path(f"{root}/clock", version)).first()["clock"]


def _instant(clock: int | None) -> Column:
    return F.timestamp_micros(F.lit(clock).cast("long"))


def _newest_alerts(spark: SparkSession, root: str, version: int, full: int) -> DataFrame:
    """The newest alert of each shipment as of ``version``, from the full list of version ``full`` on."""
    later = [version_path(f"{root}/alerts", v) for v in range(full + 1, version + 1)]
    found = spark.read.schema(ALERTS).parquet(version_path(f"{root}/full", full), *later)
    rest = [c for c in found.columns if c not in ("shipment_id", "version")]
    newest = found.groupBy("shipment_id").agg(F.max(F.struct("version", *rest)).alias("a"))
    return newest.select("shipment_id", "a.*").select(*found.columns).filter("NOT withdrawn")


def _alerts_at(spark: SparkSession, root: str, version: int) -> DataFrame:
    return _newest_alerts(spark, root, version, version - version % FULL_EVERY)


def init_alerts(shipments: DataFrame, root: str) -> None:
    """Stores which shipments of the snapshot to watch, and version 0 without alerts."""
    spark = shipments.sparkSession
    watched_shipments(shipments).write.mode("overwrite").parquet(f"{root}/watched")
    spark.createDataFrame([], ALERTS).write.mode("overwrite").parquet(version_path(f"{root}/full", 0))
    _write_clock(spark, root, 0, None)


def _to_review(watched: DataFrame, log: DataFrame, found: DataFrame, before: int | None, now: int | None) -> DataFrame:
    """Ids of shipments with new messages or with a state that becomes overdue as the clock moves on."""
    passed = F.col("overdue_at") < _instant(now)
    if before is not None:
        passed &= F.col("overdue_at") >= _instant(before)
    states = watched.select("shipment_id", "overdue_at").unionByName(with_overdue_at(log).select("shipment_id", "overdue_at"))
    return found.select("shipment_id").unionByName(states.filter(passed).select("shipment_id")).distinct()


def _differences(old: DataFrame, new: DataFrame, version: int) -> DataFrame:
    """Alerts that are new or differ, and those that no longer hold, marked as withdrawn."""
    values = F.struct("warehouse_id", "overdue_since", "still_overdue")
    both = old.select("shipment_id", values.alias("old")).join(new.select("shipment_id", values.alias("new")), "shipment_id", "full")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "shipment_id", F.coalesce("new", "old").alias("a"), F.col("new").isNull().alias("withdrawn"),
        F.lit(version).cast("long").alias("version"),
    ).select("shipment_id", "a.*", "withdrawn", "version")


def apply_batch(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """What micro-batch ``epoch`` does with its new messages: version epoch -> epoch + 1."""

    def run(found: DataFrame, epoch: int) -> None:
        version = epoch + 1
        before = _clock(spark, root, epoch)
        latest = found.agg(F.max(F.unix_micros("changed_at"))).first()[0]
        now = max((c for c in (before, latest) if c is not None), default=None)
        watched = spark.read.schema(WATCHED).parquet(f"{root}/watched")
        log = messages.logged(spark, f"{root}/messages", STATE_COLUMNS)
        ids = _to_review(watched, log, found, before, now).persist()
        new = overdue_shipments(
            watched.join(ids, "shipment_id", "left_semi"), log.join(ids, "shipment_id", "left_semi"), _instant(now)
        )
        old = _alerts_at(spark, root, epoch).join(ids, "shipment_id", "left_semi")
        _differences(old, new, version).write.mode("overwrite").parquet(version_path(f"{root}/alerts", version))
        ids.unpersist()
        if version % FULL_EVERY == 0:
            full = _newest_alerts(spark, root, version, version - FULL_EVERY)
            full.write.mode("overwrite").parquet(version_path(f"{root}/full", version))
        _write_clock(spark, root, version, now)

    return run


def start_alerts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts raising alerts under ``root``, where ``init_alerts`` must have written version 0."""
    handle = apply_batch(stream.sparkSession, root)
    return messages.start_once(stream, STATE_COLUMNS, f"{root}/messages", checkpoint, handle, available_now)


def raised_alerts(spark: SparkSession, root: str, version: int) -> DataFrame:
    """What one version reports: alerts that are new or changed, and withdrawn ones."""
    return spark.read.schema(ALERTS).parquet(version_path(f"{root}/alerts", version)).drop("version")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment that is or was overdue, as of the last finished batch."""
    alerts = _alerts_at(spark, root, latest_version(spark, f"{root}/clock"))
    return alerts.select("shipment_id", "warehouse_id", "overdue_since", "still_overdue")
