"""Shipments that someone should look at: booked twice, or reopened after they were finished."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.changes import first_arrivals

MOST_DAYS = 3
AMOUNTS = ("shipment_value_inr", "freight_revenue_inr")
BAND = 0.0102  # logarithm of the ratio that a band of amounts spans, a little over that of amounts 1% apart
ENDED = ("Delivered", "Delayed", "Cancelled", "Returned")


def _within_one_percent(a: Column, b: Column) -> Column:
    return F.abs(a - b) * 100 <= F.greatest(a, b)


def double_bookings(shipments: DataFrame) -> DataFrame:
    """Pairs of shipments of one site and customer, at most three days and 1% of both amounts apart.

    Rows meet only if they agree in site, customer, day and band of revenue;
    one side stands for each of the next three days and for the bands beside
    its own. So even the rows of a very large customer meet few others, and no
    customer is gathered in one task. Copies of a row collapse beforehand.
    """
    rows = (
        shipments.filter(
            F.col("shipment_date").isNotNull() & (F.col("delivery_status") != "Cancelled")
            & (F.col(AMOUNTS[0]) > 0) & (F.col(AMOUNTS[1]) > 0)
        )
        .select("shipment_id", "warehouse_id", "customer_id", "shipment_date", *AMOUNTS)
        .distinct()
        .withColumn("band", F.floor(F.log(F.col(AMOUNTS[1]).cast("double")) / BAND))
    )
    keys = ("warehouse_id", "customer_id", "shipment_date", "band")
    later = rows.select(*keys, *[F.col(c).alias(f"other_{c}") for c in ("shipment_id", *AMOUNTS)])
    earlier = (
        rows.withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(MOST_DAYS))))
        .withColumn("shipment_date", F.date_add("shipment_date", F.col("days")))
        .withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    )
    close = [_within_one_percent(F.col(c), F.col(f"other_{c}")) for c in AMOUNTS]
    ids = (F.col("shipment_id"), F.col("other_shipment_id"))
    return (
        earlier.join(later, list(keys))
        .filter((ids[0] != ids[1]) & close[0] & close[1])
        .groupBy(F.least(*ids).alias("first_shipment_id"), F.greatest(*ids).alias("second_shipment_id"))
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min(F.least(AMOUNTS[1], f"other_{AMOUNTS[1]}")).alias("revenue_at_risk_inr"),
        )
    )


def reopened_shipments(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that put a finished shipment back in transit, with the false report before and the finish after them.

    Changes are taken in the order in which they happened. Before a shipment's
    first one stands its stored status, if all of its rows agree on it.
    """
    status = F.when(F.col("op") != "delete", F.col("delivery_status"))
    found = first_arrivals(changes, ("shipment_id", "changed_at", "op", "delivery_status", "source")).withColumn("status", status)
    order = Window.partitionBy("shipment_id").orderBy("changed_at", "change_id")
    # Read backwards, what follows a change has been seen before it.
    later = Window.partitionBy("shipment_id").orderBy(F.desc("changed_at"), F.desc("change_id"))
    finish = F.when(F.col("status").isin(*ENDED), F.col("changed_at"))
    sequence = (
        found.withColumn("before", F.lag(F.struct("status", "source")).over(order))
        .withColumn("finished_again_at", F.last(finish, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("status") == "In Transit")
    )
    one = (F.min("delivery_status") == F.max("delivery_status")) & (F.count("delivery_status") == F.count("*"))
    stored = (
        shipments.join(sequence.filter("before IS NULL").select("shipment_id"), "shipment_id", "left_semi")
        .groupBy("shipment_id")
        .agg(F.when(one, F.min("delivery_status")).alias("stored_status"))
    )
    last = F.when(F.col("before").isNull(), F.col("stored_status")).otherwise(F.col("before.status"))
    return (
        sequence.join(stored, "shipment_id", "left")
        .withColumn("finished_status", last)
        .filter(F.col("finished_status").isin(*ENDED))
        .select(
            "shipment_id", "change_id", "finished_status", F.col("before.source").alias("finished_source"),
            F.col("changed_at").alias("reopened_at"), "finished_again_at",
        )
    )
