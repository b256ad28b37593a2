"""Reports over the fact that stay current as changes stream in, kept from running counts.

A report names counts that add up over fact rows. After a micro-batch, what its
new images count is added to the running counts, and what the replaced rows
counted is taken away. A batch then costs what it changes, not a read of the
whole fact. The running counts are versioned like the fact, so a replayed batch
starts from the same ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.plans import detail, reports
from freightlens.sources.tables import Star


@dataclass(frozen=True)
class LiveReport:
    keys: tuple[str, ...]
    counts: Callable[[DataFrame], DataFrame]  # from fact rows: one row per keys, with counts that add up
    result: Callable[[DataFrame], DataFrame]  # the report, from running counts


def on_time_by_warehouse(warehouses: DataFrame, customers: DataFrame) -> LiveReport:
    """On-time share per warehouse name."""
    return LiveReport(
        ("warehouse_name",),
        lambda fact: reports.on_time_counts(detail.shipment_detail(Star(warehouses, customers, fact))),
        reports.on_time_shares,
    )


def in_transit_backlog() -> LiveReport:
    """Shipments still in transit per site; counted per ship date, so the oldest is known after others leave."""
    return LiveReport(("warehouse_id", "shipment_date"), reports.in_transit_by_ship_date, reports.backlog_by_site)


def report_path(root: str, name: str, version: int) -> str:
    return f"{root}/reports/{name}/v{version:08d}"


def _counts_path(root: str, name: str, version: int) -> str:
    return f"{root}/report_counts/{name}/v{version:08d}"


def _write(spark: SparkSession, root: str, name: str, report: LiveReport, counts: DataFrame, version: int) -> None:
    path = _counts_path(root, name, version)
    counts.write.mode("overwrite").parquet(path)
    report.result(spark.read.schema(counts.schema).parquet(path)).write.mode("overwrite").parquet(
        report_path(root, name, version)
    )


def start(fact: DataFrame, root: str, reports_by_name: dict[str, LiveReport]) -> None:
    """Version 0 of each report, counted over the whole fact."""
    for name, report in reports_by_name.items():
        _write(fact.sparkSession, root, name, report, report.counts(fact), 0)


def advance(added: DataFrame, removed: DataFrame, root: str, version: int, reports_by_name: dict[str, LiveReport]) -> None:
    """Version ``version`` of each report: the one before, with fact rows added and removed."""
    spark = added.sparkSession
    for name, report in reports_by_name.items():
        more, less = report.counts(added), report.counts(removed)
        numbers = [c for c in more.columns if c not in report.keys]
        before = spark.read.schema(more.schema).parquet(_counts_path(root, name, version - 1))
        counts = (
            before.unionByName(more)
            .unionByName(less.select(*report.keys, *[(-F.col(n)).alias(n) for n in numbers]))
            .groupBy(*report.keys)
            .agg(*[F.sum(n).alias(n) for n in numbers])
            .filter(F.greatest(*[F.abs(n) for n in numbers], F.lit(0)) > 0)
        )
        _write(spark, root, name, report, counts, version)
