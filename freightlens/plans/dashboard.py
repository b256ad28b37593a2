"""Tile and chart datasets behind the logistics dashboard.

Each function reads the flat extract (or, for ``load_summary``, the bare
fact) and returns the small table one tile or chart draws. Aggregates are
global or by a handful of keys, so each plan is a scan, a map-side partial
aggregate, one small shuffle and a final aggregate.

``measures_by`` exposes the dashboard's measure vocabulary: any of its
eleven measures by any of its ten dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import month_period
from freightlens.functions.numeric import as_exact, exact_mean, percent, rounded, summed_money
from freightlens.schemas import STATUS_DISPLAY_ORDER

CANCELLED = "Cancelled"


def _billed() -> Column:
    """The dashboard's "not cancelled": not exactly Cancelled, NULL status included."""
    s = F.col("delivery_status")
    return s.isNull() | (s != CANCELLED)


def _pct_label(pct: Column) -> Column:
    return F.when(pct.isNotNull(), F.concat(F.format_string("%.1f", pct), F.lit("%")))


def kpi_tiles(extract: DataFrame) -> DataFrame:
    """The four headline numbers and their display strings, one row.

    Values are rounded half away from zero before they are formatted, since
    ``format_number`` alone would round half to even.
    """
    flag = F.col("on_time_flag")
    billed = _billed()
    margin = F.when(billed, F.col("profit_margin_pct"))
    tiles = extract.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        percent(as_exact(F.sum(flag)), as_exact(F.count(flag))).alias("on_time_pct"),
        summed_money(F.when(billed, F.col("freight_revenue_inr"))).alias("total_revenue"),
        rounded(F.try_divide(F.sum(margin), as_exact(F.count(margin))), 1).alias("avg_margin_pct"),
    )
    millions = F.round(F.col("total_revenue") / F.lit(1_000_000), 2)
    return tiles.select(
        "total_shipments", "on_time_pct", "total_revenue", "avg_margin_pct",
        F.format_number(F.col("total_shipments"), 0).alias("shipments_label"),
        _pct_label(F.col("on_time_pct")).alias("on_time_label"),
        F.when(millions.isNotNull(), F.concat(millions.cast("decimal(38,2)").cast("string"), F.lit("M")))
        .alias("revenue_label"),
        _pct_label(F.col("avg_margin_pct")).alias("margin_label"),
    )


def monthly_trend(extract: DataFrame) -> DataFrame:
    """Billed revenue and profit per yyyy-MM month, ascending."""
    return (
        extract.filter(_billed() & F.col("shipment_date").isNotNull())
        .groupBy(month_period(F.col("shipment_date")).alias("month"))
        .agg(
            summed_money(F.col("freight_revenue_inr")).alias("revenue"),
            summed_money(F.col("profit_inr")).alias("profit"),
        )
        .orderBy("month")
    )


def month_of_year_trend(extract: DataFrame) -> DataFrame:
    """Revenue and profit per month of the year (years merged), one row per measure."""
    g = (
        extract.filter(F.col("shipment_date").isNotNull())
        .groupBy(F.month("shipment_date").alias("month"))
        .agg(
            summed_money(F.col("freight_revenue_inr")).alias("revenue"),
            summed_money(F.col("profit_inr")).alias("profit"),
        )
    )
    return (
        g.unpivot("month", ["profit", "revenue"], "measure", "value")
        .orderBy("month", "measure")
    )


def on_time_rate_by_warehouse(extract: DataFrame) -> DataFrame:
    """Mean stored flag * 100 per warehouse name over flagged rows, lowest first."""
    flag = F.col("on_time_flag")
    return (
        extract.filter(flag.isNotNull())
        .groupBy("warehouse_name")
        .agg(percent(as_exact(F.sum(flag)), as_exact(F.count(flag))).alias("on_time_pct"))
        .orderBy(F.asc("on_time_pct"), F.asc("warehouse_name"))
    )


def status_distribution(extract: DataFrame) -> DataFrame:
    """Count per status, exactly five rows in display order, zero when absent.

    The counts come from one conditional aggregate, then are unpivoted into
    the fixed label order, so an absent status still yields its row.
    """
    counts = extract.agg(
        *[F.count_if(F.col("delivery_status") == s).alias(f"s{i}") for i, s in enumerate(STATUS_DISPLAY_ORDER)]
    )
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(s).alias("delivery_status"), F.col(f"s{i}").alias("shipments"))
             for i, s in enumerate(STATUS_DISPLAY_ORDER)]
    return (
        counts.select(F.inline(F.array(*pairs)))
        .orderBy("pos")
        .select("delivery_status", "shipments")
    )


def segment_margin(extract: DataFrame) -> DataFrame:
    """Blended margin per segment over billed rows with a segment, highest first."""
    g = (
        extract.filter(_billed() & F.col("customer_segment").isNotNull())
        .groupBy("customer_segment")
        .agg(
            summed_money(F.col("freight_revenue_inr")).alias("revenue"),
            summed_money(F.col("profit_inr")).alias("profit"),
        )
    )
    return g.withColumn("margin_pct", percent(F.col("profit"), F.col("revenue"))).orderBy(
        F.desc("margin_pct"), F.asc("customer_segment")
    )


def volume_by_region(extract: DataFrame) -> DataFrame:
    """Shipments per warehouse region and whole-percent share of the counted total.

    The total is summed over the few regions' counts, so the fact is read once.
    """
    total = F.sum("shipments").over(Window.partitionBy())
    return (
        extract.filter(F.col("warehouse_region").isNotNull())
        .groupBy("warehouse_region")
        .agg(F.count(F.lit(1)).alias("shipments"))
        .withColumn("share_pct", percent(as_exact(F.col("shipments")), as_exact(total), 0).cast("int"))
        .orderBy(F.desc("shipments"), F.asc("warehouse_region"))
    )


# Dimensions the dashboard can slice by.
DIMENSIONS = (
    "shipment_id", "shipment_date", "delivery_date", "warehouse_name", "warehouse_region",
    "state", "customer_name", "customer_segment", "customer_region", "delivery_status",
)


def measure(name: str) -> Column:
    """One of the dashboard's eleven measures as an aggregate column."""
    flag = F.col("on_time_flag")
    definitions = {
        "sum_shipment_value": lambda: summed_money(F.col("shipment_value_inr")),
        "sum_freight_revenue": lambda: summed_money(F.col("freight_revenue_inr")),
        "sum_operational_cost": lambda: summed_money(F.col("operational_cost_inr")),
        "sum_profit": lambda: summed_money(F.col("profit_inr")),
        "avg_planned_days": lambda: exact_mean(F.col("planned_transit_days")).cast("double"),
        "avg_actual_days": lambda: exact_mean(F.col("actual_transit_days")).cast("double"),
        "avg_profit_margin_pct": lambda: exact_mean(F.col("profit_margin_pct")).cast("double"),
        "avg_on_time_flag": lambda: F.try_divide(as_exact(F.sum(flag)), as_exact(F.count(flag))).cast("double"),
        "on_time_rate": lambda: rounded(F.try_divide(as_exact(F.sum(flag)), as_exact(F.count(flag))), 4),
        "blended_margin": lambda: rounded(F.try_divide(F.sum("profit_inr"), F.sum("freight_revenue_inr")), 4),
        "delayed_count": lambda: F.count_if(F.col("delivery_status") == "Delayed"),
    }
    if name not in definitions:
        raise ValueError(f"unknown measure {name!r}; choose from {sorted(definitions)}")
    return definitions[name]().alias(name)


MEASURES = (
    "sum_shipment_value", "sum_freight_revenue", "sum_operational_cost", "sum_profit",
    "avg_planned_days", "avg_actual_days", "avg_profit_margin_pct", "avg_on_time_flag",
    "on_time_rate", "blended_margin", "delayed_count",
)


def measures_by(extract: DataFrame, dimensions: Sequence[str] = ("warehouse_region", "delivery_status"),
                measures: Sequence[str] = MEASURES) -> DataFrame:
    """Aggregate the chosen measures by the chosen dimensions (NULL is a value)."""
    unknown = [d for d in dimensions if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; choose from {DIMENSIONS}")
    return extract.groupBy(*dimensions).agg(*[measure(m) for m in measures]).orderBy(*dimensions)


def load_summary(shipments: DataFrame) -> DataFrame:
    """On-time %, total revenue and profit, and mean margin of rows with revenue > 0."""
    flag = F.col("on_time_flag")
    margin = F.when(F.col("freight_revenue_inr") > 0, F.col("profit_margin_pct"))
    return shipments.agg(
        percent(as_exact(F.sum(flag)), as_exact(F.count(flag))).alias("on_time_pct"),
        summed_money(F.col("freight_revenue_inr")).alias("total_revenue"),
        summed_money(F.col("profit_inr")).alias("total_profit"),
        rounded(F.try_divide(F.sum(margin), as_exact(F.count(margin))), 1).alias("avg_margin_pct"),
    )


def dashboard_datasets(extract: DataFrame) -> dict[str, DataFrame]:
    """Every tile and chart dataset, keyed by the name it is written under."""
    return {
        "kpi_tiles": kpi_tiles(extract),
        "monthly_trend": monthly_trend(extract),
        "month_of_year_trend": month_of_year_trend(extract),
        "on_time_rate_by_warehouse": on_time_rate_by_warehouse(extract),
        "status_distribution": status_distribution(extract),
        "segment_margin": segment_margin(extract),
        "volume_by_region": volume_by_region(extract),
    }
