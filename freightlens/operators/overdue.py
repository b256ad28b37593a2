"""Shipments that stay in transit after their planned transit has passed.

A shipment goes through states: its stored row, then each of its changes. A
state in transit becomes overdue at the start of the day after the planned
arrival, or at its own start if that is later, unless it ends before. Only the
shipment's last state depends on the time of looking; it becomes overdue by
the clock alone, without a further message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import MICROS_PER_DAY
from freightlens.operators.changes import dedupe_shipments, with_next_change

STATE_COLUMNS = ("op", "changed_at", "shipment_id", "shipment_date", "warehouse_id", "planned_transit_days", "delivery_status")
WATCHED = "shipment_id long, warehouse_id long, overdue_at timestamp"
OVERDUE = "shipment_id long, warehouse_id long, overdue_since timestamp, still_overdue boolean"


def _due_at() -> Column:
    """When a state in transit is overdue by its plan; NULL if it is not in transit or has no date or plan."""
    days = F.unix_date("shipment_date") + F.ceil("planned_transit_days").cast("long") + F.lit(1)
    return F.when(F.col("delivery_status") == "In Transit", F.timestamp_micros(days * F.lit(MICROS_PER_DAY)))


def watched_shipments(shipments: DataFrame) -> DataFrame:
    """The stored rows that will be overdue unless a change comes first: shipment_id, warehouse_id, overdue_at.

    Repeated rows are one; ids whose rows differ and rows without an id are left out.
    """
    due = dedupe_shipments(shipments).withColumn("overdue_at", _due_at())
    return due.select("shipment_id", "warehouse_id", "overdue_at").filter("overdue_at IS NOT NULL")


def with_overdue_at(changes: DataFrame) -> DataFrame:
    """Adds to each change when the state that it begins becomes overdue, or NULL if never."""
    due = _due_at()
    in_time = F.when((F.col("op") != "delete") & due.isNotNull(), F.greatest(due, F.col("changed_at")))
    return changes.withColumn("overdue_at", in_time)


def overdue_shipments(watched: DataFrame, changes: DataFrame, now: Column) -> DataFrame:
    """Each shipment that was overdue at some time before ``now``: since when, at which site, and whether it still is.

    ``watched`` holds stored rows (see ``watched_shipments``), ``changes`` each
    change message once, with a change_id and STATE_COLUMNS.
    """
    first = changes.groupBy("shipment_id").agg(F.min("changed_at").alias("next_at"))
    stored = watched.join(first, "shipment_id", "left").withColumn("is_last", F.col("next_at").isNull())
    columns = ("shipment_id", "warehouse_id", "overdue_at", "next_at", "is_last")
    states = stored.select(*columns).unionByName(with_next_change(with_overdue_at(changes)).select(*columns))
    return (
        states.filter(F.col("overdue_at") < F.coalesce("next_at", now))
        .groupBy("shipment_id")
        .agg(F.min(F.struct("overdue_at", "warehouse_id")).alias("first"), F.bool_or("is_last").alias("still_overdue"))
        .select("shipment_id", "first.warehouse_id", F.col("first.overdue_at").alias("overdue_since"), "still_overdue")
    )
