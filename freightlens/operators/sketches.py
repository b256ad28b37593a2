"""Approximate aggregates over the fact: transit percentiles, distinct customers,
and heavy customers.

Percentiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``); both merge
per-partition sketches, so memory per task is bounded however hot a site or
month is. Heavy customers need no sketch: a partially aggregated count per
customer is already one row per customer per task before the shuffle, and
gives exact shares at the cost of one small hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_period, utc_date
from freightlens.operators.changes import first_arrivals

# Rank error of the percentile sketch: 1 / PERCENTILE_ACCURACY of the row count.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_transit_percentiles(shipments: DataFrame) -> DataFrame:
    """Per site: row count and approximate p50, p90 and p99 of actual transit days
    over Delivered and Delayed rows (repeats counted)."""
    rows = shipments.filter(
        F.col("delivery_status").isin("Delivered", "Delayed") & F.col("actual_transit_days").isNotNull()
    )
    q = F.percentile_approx("actual_transit_days", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        rows.groupBy("warehouse_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            "warehouse_id", "n_rows",
            *[F.col("q")[i].cast("decimal(5,1)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_distinct_customers_by_month(shipments: DataFrame) -> DataFrame:
    """Per ship month: exact row count and estimated number of distinct customers."""
    rows = shipments.filter(F.col("customer_id").isNotNull() & F.col("shipment_date").isNotNull())
    return (
        rows.groupBy(month_period(F.col("shipment_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("distinct_customers"),
        )
        .orderBy("month")
    )


def heavy_customers(shipments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all rows with a customer, with shares.

    The total is summed over the customers' counts, whose shuffle Spark reuses,
    so the fact is read once.
    """
    counts = (
        shipments.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.select("customer_id", (F.col("n") / counts.select(F.sum("n")).scalar()).alias("share"))
        .filter(F.col("share") >= F.lit(min_share))
    )


def change_latency_by_source(changes: DataFrame) -> DataFrame:
    """Feed lag per change source and UTC day of ``changed_at``: messages, and the
    approximate median, 90th percentile and maximum of minutes from change to
    first arrival. Each message counts once (its first-arrived copy)."""
    firsts = first_arrivals(changes, ("received_at", "changed_at", "source"))
    lag = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(60_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        firsts.groupBy("source", utc_date(F.col("changed_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("changes"), q.alias("q"), F.max(lag).alias("max_latency_min"))
        .select("source", "day", "changes", F.col("q")[0].alias("p50_latency_min"),
                F.col("q")[1].alias("p90_latency_min"), "max_latency_min")
        .orderBy("source", "day")
    )
