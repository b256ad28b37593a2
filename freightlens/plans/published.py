"""Published monthly figures, kept up to date month by month as shipments change.

The figures lie in one folder per month. After a batch of changes, what the
replaced rows counted is taken from each month and what the new images count
is added, so only changed shipments are read beside the first figures. Then
just the folders of restated months are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.changes import winning_changes
from freightlens.plans import detail, reports
from freightlens.schemas import FACT_COLUMNS
from freightlens.sources.tables import Star

FIGURES = "month string, total_revenue decimal(22,2), total_profit decimal(22,2)"
AMOUNTS = ("revenue", "profit")


def month_figures(star: Star) -> DataFrame:
    """Revenue and profit of each month with shipments that are not cancelled; 0 where all amounts are NULL."""
    totals = reports.totals_by_month(detail.shipment_detail(star))
    amounts = [F.coalesce(f"total_{a}", F.lit(0)).cast("decimal(22,2)").alias(f"total_{a}") for a in AMOUNTS]
    return totals.select(F.format_string("%04d-%02d", "ship_year", "ship_month_num").alias("month"), *amounts)


def restatement(star: Star, changes: DataFrame) -> DataFrame:
    """Each month's revenue and profit before and after ``changes`` are merged into the fact, and the difference."""
    winners = winning_changes(changes)
    replaced = star.shipments.join(winners.select("shipment_id"), "shipment_id", "left_semi").select(*FACT_COLUMNS)
    images = winners.filter(F.col("op") != "delete").select(*FACT_COLUMNS)

    def counted(shipments: DataFrame, before: int, change: int) -> DataFrame:
        figures = month_figures(Star(star.warehouses, star.customers, shipments))
        return figures.select(
            "month",
            *[(F.col(f"total_{a}") * before).alias(f"{a}_before") for a in AMOUNTS],
            *[(F.col(f"total_{a}") * change).alias(f"{a}_change") for a in AMOUNTS],
        )

    parts = counted(star.shipments, 1, 0).unionByName(counted(replaced, 0, -1)).unionByName(counted(images, 0, 1))
    sums = parts.groupBy("month").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])
    columns = []
    for a in AMOUNTS:
        before, change = F.col(f"{a}_before"), F.col(f"{a}_change")
        columns += [
            before.cast("decimal(22,2)").alias(f"{a}_before"),
            (before + change).cast("decimal(22,2)").alias(f"{a}_after"),
            change.cast("decimal(23,2)").alias(f"{a}_change"),
        ]
    return sums.select("month", *columns)


def publish(figures: DataFrame, path: str) -> None:
    """Writes one folder per month of ``figures``; folders of other months stay as they are."""
    writer = figures.coalesce(1).write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FIGURES).parquet(path).select("month", "total_revenue", "total_profit")


def refresh(spark: SparkSession, restated: DataFrame, path: str) -> list[str]:
    """Publishes the figures after a restatement where they differ from those at ``path``; returns these months.

    Refreshing again with the same changes finds no difference and writes nothing.
    """
    after = restated.select("month", *[F.col(f"{a}_after").alias(f"total_{a}") for a in AMOUNTS])
    stale = after.exceptAll(published(spark, path)).collect()  # one row per month at most
    if stale:
        publish(spark.createDataFrame(stale, FIGURES), path)
    return sorted(row["month"] for row in stale)
