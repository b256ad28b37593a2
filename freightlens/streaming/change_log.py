"""Streaming views of the change feed itself: deduplicated messages, daily
volumes, late changes per hour, and watermarked hourly counts.

The first three come from one stream that takes each change message once (see
``messages``). Its new messages are a log of the feed without copies. Running
counts per day and per hour are brought up to date from each batch's messages
and written as a new version, which is tiny: days, or hours, by source.

Hourly counts use Structured Streaming's own watermark: an hour closes once
the watermark (latest ``changed_at`` seen minus the allowed lateness) passes
its end, is emitted once to a file sink, and later changes for it are
dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.dates import utc_date, utc_hour
from freightlens.operators.changes import latest_version, version_path
from freightlens.streaming import messages

MESSAGE_COLUMNS = ("op", "shipment_id", "changed_at", "received_at", "source")


@dataclass(frozen=True)
class RunningCounts:
    """Counts over messages that are brought up to date by merging those of new ones."""

    keys: tuple[str, ...]
    schema: str
    count: Callable[[DataFrame, Column], DataFrame]  # from messages and the allowance
    merge: dict[str, Callable[[str], Column]]


def _daily_counts(found: DataFrame, allowance: Column) -> DataFrame:
    late = F.col("received_at") > F.col("changed_at") + allowance
    return found.groupBy(utc_date(F.col("changed_at")).alias("day"), "source", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(late).alias("late_changes")
    )


def _hourly_lateness(found: DataFrame, allowance: Column) -> DataFrame:
    timed = found.withColumn("hour", utc_hour(F.col("changed_at")))
    late = F.col("received_at") > F.col("hour") + F.expr("INTERVAL 1 HOUR") + allowance
    return timed.groupBy("source", "hour").agg(
        F.count_if(late).alias("late_changes"),
        F.count_if(~late).alias("counted_changes"),
        F.max(F.when(late, F.col("received_at"))).alias("last_received_at"),
    )


RUNNING = {
    "daily_volume": RunningCounts(
        ("day", "source", "op"),
        "day date, source string, op string, changes long, late_changes long",
        _daily_counts,
        {"changes": F.sum, "late_changes": F.sum},
    ),
    "hourly_lateness": RunningCounts(
        ("source", "hour"),
        "source string, hour timestamp, late_changes long, counted_changes long, last_received_at timestamp",
        _hourly_lateness,
        {"late_changes": F.sum, "counted_changes": F.sum, "last_received_at": F.max},
    ),
}


def advance_counts(spark: SparkSession, out: str, allowance: str) -> Callable[[DataFrame, int], None]:
    """Brings all running counts from the version of batch ``epoch - 1`` to that of ``epoch``."""

    def run(found: DataFrame, epoch: int) -> None:
        for name, running in RUNNING.items():
            total = running.count(found, F.expr(f"INTERVAL {allowance}"))
            if epoch > 0:
                before = spark.read.schema(running.schema).parquet(version_path(f"{out}/{name}", epoch - 1))
                merged = [how(column).alias(column) for column, how in running.merge.items()]
                total = before.unionByName(total).groupBy(*running.keys).agg(*merged)
            total.coalesce(1).write.mode("overwrite").parquet(version_path(f"{out}/{name}", epoch))

    return run


def start_dedupe_stream(stream: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour",
                        available_now: bool = True) -> StreamingQuery:
    """Starts taking each change once; a change later than ``lateness`` counts as late."""
    handle = advance_counts(stream.sparkSession, out, lateness)
    return messages.start_once(stream, MESSAGE_COLUMNS, f"{out}/messages", checkpoint, handle, available_now)


def deduped_changes(spark: SparkSession, out: str) -> DataFrame:
    """Each change once, with its first arrival time."""
    found = messages.logged(spark, f"{out}/messages", MESSAGE_COLUMNS)
    return found.select("change_id", "op", "shipment_id", "changed_at", "received_at")


def running_counts(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Running counts as of the last finished batch."""
    root = f"{out}/{name}"
    return spark.read.schema(RUNNING[name].schema).parquet(version_path(root, latest_version(spark, root)))


def change_volume_by_day(spark: SparkSession, out: str) -> DataFrame:
    """Daily change counts per source and op, with late arrivals."""
    return running_counts(spark, out, "daily_volume")


def late_change_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Sources and hours with changes that arrived after the hour's counts had closed.

    Counts close the allowed lateness after the hour's end; a change received
    just then is still in time.
    """
    return running_counts(spark, out, "hourly_lateness").filter("late_changes > 0")


def hourly_counts(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Changes per source and hour of ``changed_at``; an hour closes ``lateness`` after
    the newest change seen passes its end, later changes for it are dropped.
    Copies of a message count once: they share its time, so a copy that comes
    after the message was forgotten is late itself."""
    return (
        stream.withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("changed_at", "1 hour").alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "source", "changes")
    )


def start_hourly_stream(stream: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour",
                        available_now: bool = True) -> StreamingQuery:
    """Appends each closed hour once to a Parquet file sink (exactly once via its log)."""
    writer = (
        hourly_counts(stream, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
