"""How much a site had in transit when its shipments set out.

Every state of a shipment in which it is in transit adds one to its site's
backlog when it begins and takes one away when it ends. The backlog at a
departure is the sum of all such steps up to its instant: a running sum, not a
look at the whole fact for each departure. Steps are summed within each hour of
a site, and hours are joined by their totals, so a site with very many changes
is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_hour
from freightlens.operators.changes import first_arrivals

START = "1970-01-01T00:00:00+00:00"  # stands for the time before all changes


def _states(changes: DataFrame) -> DataFrame:
    """Each change with its place in its shipment's history, and when the next one follows."""
    order = Window.partitionBy("shipment_id").orderBy("changed_at", "change_id")
    found = first_arrivals(changes, ("shipment_id", "changed_at", "op", "warehouse_id", "delivery_status"))
    return found.select(
        "*", F.lead("changed_at").over(order).alias("until"), F.lag("change_id").over(order).isNull().alias("is_first")
    )


def _steps(shipments: DataFrame, states: DataFrame) -> DataFrame:
    """(warehouse_id, at, step) for each begin and end of being in transit."""
    moving = F.col("delivery_status") == "In Transit"
    images = states.filter(moving & (F.col("op") != "delete") & (F.col("until").isNull() | (F.col("until") > F.col("changed_at"))))
    firsts = states.filter("is_first").select("shipment_id", F.col("changed_at").alias("until"))
    stored = shipments.filter(moving).join(firsts, "shipment_id", "left").withColumn("changed_at", F.lit(START).cast("timestamp"))
    every = images.select("warehouse_id", "changed_at", "until").unionByName(stored.select("warehouse_id", "changed_at", "until"))
    begin, end = (F.struct(F.col(c).alias("at"), F.lit(n).cast("long").alias("step")) for c, n in (("changed_at", 1), ("until", -1)))
    return every.select("warehouse_id", F.inline(F.array(begin, end))).filter("at IS NOT NULL AND warehouse_id IS NOT NULL")


def departures(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """shipment_id, warehouse_id, outcome and backlog of each shipment that the change feed saw set out.

    A shipment sets out with its first change if that inserts it. The outcome
    is its status after all changes, NULL once it is deleted. Its own row counts
    in the backlog if it is in transit then.
    """
    states = _states(changes)
    last = states.filter("until IS NULL").select("shipment_id", F.when(F.col("op") != "delete", F.col("delivery_status")).alias("outcome"))
    left = states.filter((F.col("op") == "insert") & F.col("is_first") & F.col("warehouse_id").isNotNull()).join(last, "shipment_id")
    summed = _steps(shipments, states).groupBy("warehouse_id", "at").agg(F.sum("step").alias("step"))
    rows = summed.select("*", F.lit(None).cast("long").alias("shipment_id"), F.lit(None).cast("string").alias("outcome")).unionByName(
        left.select("warehouse_id", F.col("changed_at").alias("at"), F.lit(0).cast("long").alias("step"), "shipment_id", "outcome")
    ).withColumn("hour", utc_hour(F.col("at")))
    earlier = Window.partitionBy("warehouse_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = summed.groupBy("warehouse_id", utc_hour(F.col("at")).alias("hour")).agg(F.sum("step").alias("total"))
    # Hours in which shipments only set out have no steps of their own.
    hours = hours.unionByName(left.select("warehouse_id", utc_hour(F.col("changed_at")).alias("hour"), F.lit(0).cast("long").alias("total")))
    hours = hours.groupBy("warehouse_id", "hour").agg(F.sum("total").alias("total"))
    before = hours.select("warehouse_id", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("warehouse_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("within", F.sum("step").over(inside))
        .filter("shipment_id IS NOT NULL")
        .join(before, ["warehouse_id", "hour"])
        .select("shipment_id", "warehouse_id", "outcome", (F.col("before") + F.col("within")).alias("backlog"))
    )


def delays_by_site_backlog(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Per site: departures that ended delivered and delayed, and the mean backlog when each kind set out."""
    delivered, delayed = (F.col("outcome") == status for status in ("Delivered", "Delayed"))
    return (
        departures(shipments, changes)
        .filter(delivered | delayed)
        .groupBy("warehouse_id")
        .agg(
            F.count_if(delivered).alias("delivered"),
            F.count_if(delayed).alias("delayed"),
            F.avg(F.when(delivered, F.col("backlog"))).alias("avg_backlog_delivered"),
            F.avg(F.when(delayed, F.col("backlog"))).alias("avg_backlog_delayed"),
        )
    )
