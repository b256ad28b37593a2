"""Merging the operational change feed into the shipment fact.

Every change message is the full new image of one shipment (or a delete)
with the moment it happened (``changed_at``) and a message id
(``change_id``). For each shipment the change with the greatest
``(changed_at, change_id)`` wins; arrival order does not matter, and a
message that arrives twice has no further effect.

A resent message counts once, as its first-arrived copy (a ``min`` over a
struct led by ``received_at``, per ``change_id``). The winner per shipment is
then a ``max`` over a struct led by ``(changed_at, change_id)``. Both are
ordinary hash aggregates with a map-side partial step, so copies collapse
before each shuffle and no shipment's history is gathered into one task.

The merged fact is stored as a *versioned* table: next to the 14 fact
columns each row records the change that produced it (``version_at``,
``version_id``; NULL for rows from the original snapshot), and a delete is
kept as a tombstone row (``deleted``). A change is applied only when it is
newer than the version already stored for its id, so re-applying the same
changes leaves the table unchanged and a late, older change never overwrites
a newer image or resurrects a deleted shipment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.dates import utc_instant
from freightlens.functions.rules import any_true, names_where
from freightlens.schemas import FACT_COLUMNS, SHIPMENT_CHANGES, SHIPMENTS

VERSION_AT, VERSION_ID, DELETED = "version_at", "version_id", "deleted"
IMAGE_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "shipment_id")
VERSIONED = T.StructType(
    list(SHIPMENTS.fields)
    + [
        T.StructField(VERSION_AT, T.TimestampType()),
        T.StructField(VERSION_ID, T.LongType()),
        T.StructField(DELETED, T.BooleanType()),
    ]
)


def copy_order(wanted: Iterable[str]) -> list[str]:
    """The columns that order the copies of one change message, for a result with the columns ``wanted``.

    The earliest ``received_at`` comes first, then the least content, column by
    column in table order. Columns after the last wanted one can only tell
    apart copies that agree in all wanted ones, so they need not be read.
    """
    columns = SHIPMENT_CHANGES.fieldNames()
    last = max(map(columns.index, wanted))
    return ["received_at", *(c for c in columns[: last + 1] if c not in ("change_id", "received_at"))]


def first_arrivals(changes: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """change_id and the columns ``wanted`` of each change message once: of the copy that arrived first.

    Other copies of a resent message never count, even if they differ. A hash
    aggregate on the message id with a map-side partial step.
    """
    wanted = [c for c in wanted if c != "change_id"]
    copy = F.min(F.struct(*copy_order(wanted))).alias("m")
    return changes.groupBy("change_id").agg(copy).select("change_id", *[f"m.{c}" for c in wanted])


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per shipment id: its change with the greatest (changed_at, change_id).

    Columns: shipment_id, changed_at, change_id, op and the image columns.
    """
    image = F.struct("changed_at", "change_id", "op", *IMAGE_COLUMNS)
    return (
        first_arrivals(changes, ("shipment_id", "changed_at", "op", *IMAGE_COLUMNS))
        .groupBy("shipment_id")
        .agg(F.max(image).alias("w"))
        .select("shipment_id", "w.*")
    )


def apply_changes(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact after the changes: unchanged ids keep their stored rows (repeats
    kept); each changed id holds its winning image, or nothing if that is a delete.
    """
    return apply_winners(shipments, winning_changes(changes))


def apply_winners(shipments: DataFrame, winners: DataFrame) -> DataFrame:
    """``apply_changes`` for changes already reduced to the winning one of each shipment."""
    kept = shipments.join(winners.select("shipment_id"), "shipment_id", "left_anti")
    images = winners.filter(F.col("op") != "delete").select(*FACT_COLUMNS)
    return kept.select(*FACT_COLUMNS).unionByName(images)


def fact_as_of(shipments: DataFrame, changes: DataFrame, at: str | dt.datetime) -> DataFrame:
    """The fact as it stood at ``at`` (UTC): only changes with changed_at <= at apply.

    The time filter is a plain predicate on the change table, so it is pushed
    into the scan.
    """
    cutoff = utc_instant(at)
    return apply_changes(shipments, changes.filter(F.col("changed_at") <= cutoff))


# --- Versioned fact table ---------------------------------------------------------


def versioned_snapshot(shipments: DataFrame) -> DataFrame:
    """A snapshot fact as the first version of a versioned table (no change applied)."""
    return shipments.select(
        *FACT_COLUMNS,
        F.lit(None).cast("timestamp").alias(VERSION_AT),
        F.lit(None).cast("bigint").alias(VERSION_ID),
        F.lit(False).alias(DELETED),
    )


def winning_images(changes: DataFrame) -> DataFrame:
    """The winning change of each shipment as a row of a versioned table; a delete is a marker without values."""
    deleted = F.col("op") == "delete"
    return winning_changes(changes).select(
        "shipment_id",
        *[F.when(~deleted, F.col(c)).alias(c) for c in IMAGE_COLUMNS],
        F.col("changed_at").alias(VERSION_AT),
        F.col("change_id").alias(VERSION_ID),
        deleted.alias(DELETED),
    )


def newer_images(images: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``images`` that are newer than what ``stored``, a versioned table, holds for their shipment.

    Only ids that changed before carry a version, so few rows are compared.
    """
    current = (
        stored.filter(F.col(VERSION_AT).isNotNull())
        .groupBy(F.col("shipment_id").alias("id"))
        .agg(F.max(F.struct(VERSION_AT, VERSION_ID)).alias("current"))
    )
    newer = F.col("current").isNull() | (F.struct(VERSION_AT, VERSION_ID) > F.col("current"))
    return images.join(current, F.col("shipment_id") == F.col("id"), "left").filter(newer).select(*VERSIONED.fieldNames())


def newest_images(images: DataFrame) -> DataFrame:
    """The newest image of each shipment among rows of versioned tables that all carry a version."""
    rest = [c for c in VERSIONED.fieldNames() if c not in ("shipment_id", VERSION_AT, VERSION_ID)]
    newest = F.max(F.struct(VERSION_AT, VERSION_ID, *rest)).alias("newest")
    return images.groupBy("shipment_id").agg(newest).select("shipment_id", "newest.*").select(*VERSIONED.fieldNames())


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies changes to a versioned fact, keeping only changes newer than what is stored.

    The full fact is touched once, by an anti-join on the ids that take a new image.
    """
    fresh = newer_images(winning_images(changes), current)
    kept = current.join(fresh.select("shipment_id"), "shipment_id", "left_anti")
    return kept.select(*VERSIONED.fieldNames()).unionByName(fresh)


def visible(versioned: DataFrame) -> DataFrame:
    """The fact rows of a versioned table: tombstones dropped, version columns removed."""
    return versioned.filter(~F.col(DELETED)).select(*FACT_COLUMNS)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Writes one version of a versioned fact table; rewriting a version is idempotent."""
    path = version_path(root, version)
    df.select(*VERSIONED.fieldNames()).write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema(VERSIONED).parquet(version_path(root, version))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest version written in full under ``root``, or None if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "v*/_SUCCESS")) or []
    return max((int(f.getPath().getParent().getName()[1:]) for f in done), default=None)


def apply_to_latest(spark: SparkSession, root: str, snapshot: DataFrame, changes: DataFrame) -> int:
    """Merges ``changes`` into the latest version under ``root`` and writes the next one; returns its number.

    Versions and delete markers carry over, so a change older than one applied
    by an earlier run never wins. The ids of applied messages are kept beside
    the table: a copy that arrives in a later run has no effect, even if it
    differs. The first run starts from ``snapshot``.
    """
    latest = latest_version(spark, root)
    version = (latest or 0) + 1
    if latest is None:
        current, fresh = versioned_snapshot(snapshot), changes
    else:
        current = read_version(spark, root, latest)
        applied = spark.read.schema("change_id long").parquet(*(_applied_path(root, v) for v in range(1, version)))
        fresh = changes.join(applied, "change_id", "left_anti")
    fresh.select("change_id").write.mode("overwrite").parquet(_applied_path(root, version))
    write_version(merge_changes(current, fresh), root, version)
    return version


def _applied_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/applied/v{version:08d}"


# --- Deduplication, audit and history --------------------------------------------


CONFLICTING = "conflicting"
DEDUPED = T.StructType([*SHIPMENTS.fields, T.StructField("copies", T.LongType()), T.StructField(CONFLICTING, T.BooleanType())])


def _versions(shipments: DataFrame) -> DataFrame:
    """Every distinct row with its number of copies, and whether other rows of its id differ or it has no id.

    Copies collapse before the shuffle, in a hash aggregate over plain columns.
    An id's rows differ where its most frequent row is not all of them; this
    second count reuses the shuffle of the first.
    """
    rows = shipments.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    differing = (
        rows.groupBy(F.col("shipment_id").alias("id"))
        .agg((F.sum("copies") > F.max("copies")).alias("differs"))
        .filter("differs")
    )
    return rows.join(differing, F.col("shipment_id").eqNullSafe(F.col("id")), "left").select(
        *FACT_COLUMNS, "copies", (F.col("differs").isNotNull() | F.col("shipment_id").isNull()).alias(CONFLICTING)
    )


def dedupe_shipments(shipments: DataFrame) -> DataFrame:
    """One row per id whose stored rows are all identical; conflicting ids and rows
    without id drop."""
    return _versions(shipments).filter(~F.col(CONFLICTING)).select(*FACT_COLUMNS)


def conflicting_versions(shipments: DataFrame) -> DataFrame:
    """The quarantine: every distinct stored version of an id whose rows differ, and
    every distinct row without id, each with its number of copies."""
    return _versions(shipments).filter(CONFLICTING).drop(CONFLICTING)


def write_deduped(shipments: DataFrame, root: str) -> None:
    """Writes the kept rows and the quarantine in one pass, in folders of their own under ``root``."""
    _versions(shipments).write.mode("overwrite").partitionBy(CONFLICTING).parquet(root)


def read_deduped(spark: SparkSession, root: str) -> DataFrame:
    """The kept rows written by ``write_deduped``."""
    return spark.read.schema(DEDUPED).parquet(root).filter(~F.col(CONFLICTING)).select(*FACT_COLUMNS)


def read_conflicting(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by ``write_deduped``."""
    return spark.read.schema(DEDUPED).parquet(root).filter(CONFLICTING).drop(CONFLICTING)


def audit_rules(as_of: str | dt.date = "2026-03-31") -> dict[str, Column]:
    """Rechecks of the stored derived columns; each is NULL (skipped) when an input is NULL."""
    s = F.col("delivery_status")
    rev, cost, profit = F.col("freight_revenue_inr"), F.col("operational_cost_inr"), F.col("profit_inr")
    margin, flag = F.col("profit_margin_pct"), F.col("on_time_flag")
    planned, actual = F.col("planned_transit_days"), F.col("actual_transit_days")
    ship, deliv = F.col("shipment_date"), F.col("delivery_date")
    known = s.isin("Delivered", "In Transit", "Delayed", "Cancelled", "Returned")
    expected_margin = F.when(rev > 0, F.round(F.try_divide(profit * F.lit(100), rev), 2)).otherwise(F.lit(0))
    expected_flag = F.when(s == "Delivered", F.lit(1)).when(s.isin("Delayed", "Returned", "Cancelled"), F.lit(0))
    return {
        "profit_mismatch": profit != rev - cost,
        "margin_mismatch": F.when(profit.isNotNull() & rev.isNotNull(), margin != expected_margin),
        "flag_mismatch": F.when(known, ~flag.eqNullSafe(expected_flag)),
        "date_mismatch": F.when(s.isin("Delivered", "Delayed", "Returned"),
                                deliv != F.date_add(ship, F.floor(actual).cast("int"))),
        "actual_mismatch": F.when(s.isin("Delivered", "In Transit", "Cancelled"), actual != planned),
        "cancelled_amounts": F.when(
            (s == "Cancelled") & F.col("shipment_value_inr").isNotNull() & rev.isNotNull() & cost.isNotNull(),
            (F.col("shipment_value_inr") != 0) | (rev != 0) | (cost != 0),
        ),
        "overdue_in_transit": F.when(
            s == "In Transit", F.datediff(F.lit(str(as_of)).cast("date"), ship) >= F.ceil(planned)
        ),
    }


def stored_value_audit(shipments: DataFrame, as_of: str | dt.date = "2026-03-31") -> DataFrame:
    """Rows (each copy) whose stored derived values break a business rule, with the
    sorted names of the rules they break. A row-local projection: no shuffle."""
    rules = audit_rules(as_of)
    return (
        shipments.filter(any_true(rules.values()))
        .select("shipment_id", names_where(rules.items()).alias("rules"))
    )


def with_next_change(found: DataFrame) -> DataFrame:
    """Adds ``next_at``, when the shipment's next change follows, and ``is_last`` to each change.

    Changes of a shipment are ordered by changed_at, then change_id.

    A long history is cut by the hour of ``changed_at``, a value in the data, so
    it spreads over many tasks. The next change is found by a window within each
    hour of a shipment; the last change of an hour takes the first change of
    the shipment's next hour, from one row per shipment and hour.
    """
    hourly = found.withColumn("hour", F.floor(F.unix_micros("changed_at") / F.lit(3_600_000_000)))
    run = Window.partitionBy("shipment_id", "hour").orderBy("changed_at", "change_id")
    within = hourly.withColumn("within_at", F.lead("changed_at").over(run)).withColumn(
        "run_end", F.lead("change_id").over(run).isNull()
    )
    following = F.lead("first_at").over(Window.partitionBy("shipment_id").orderBy("hour"))
    starts = (
        hourly.groupBy("shipment_id", "hour")
        .agg(F.min("changed_at").alias("first_at"))
        .select(F.col("shipment_id").alias("id"), F.col("hour").alias("start_hour"), following.alias("following_at"))
    )
    same = F.col("shipment_id").eqNullSafe(F.col("id")) & F.col("hour").eqNullSafe(F.col("start_hour"))
    return within.join(starts, same, "left").select(
        *found.columns,
        F.when(F.col("run_end"), F.col("following_at")).otherwise(F.col("within_at")).alias("next_at"),
        (F.col("run_end") & F.col("following_at").isNull()).alias("is_last"),
    )


def status_history(changes: DataFrame) -> DataFrame:
    """Validity interval of every distinct change per shipment, in event-time order.

    A change is valid from its ``changed_at`` until the next change of the same
    shipment; the last change of a shipment is current unless it is a delete.
    """
    found = first_arrivals(changes, ("shipment_id", "changed_at", "op", "delivery_status"))
    return with_next_change(found).select(
        "shipment_id", "change_id", "op",
        F.when(F.col("op") != "delete", F.col("delivery_status")).alias("delivery_status"),
        F.col("changed_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        (F.col("is_last") & (F.col("op") != "delete")).alias("is_current"),
    )
