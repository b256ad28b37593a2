"""Scheduled batches that materialise and write whole report sets.

Each batch first writes the shared input once (the flat extract, or the
detail view) and computes every output from that written copy: the star
join runs once per batch instead of once per report, and the written copy
cuts the lineage so that a lost executor re-reads files rather than
recomputing joins. Outputs are replaced on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freightlens.plans import dashboard, detail, reports
from freightlens.sources import files
from freightlens.sources.tables import Star


def _summary(spark: SparkSession, counts: list[tuple[str, int]], name: str) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def dashboard_refresh(spark: SparkSession, star: Star, out: str) -> DataFrame:
    """Writes the extract (CSV) and every tile and chart dataset (CSV) under ``out``.

    All of them are computed from one Parquet copy of the extract, so no text
    is parsed again. Returns one row per written dataset with its row count.
    """
    copy = f"{out}/_extract"
    detail.flat_extract(star).write.mode("overwrite").parquet(copy)
    extract = spark.read.parquet(copy)
    files.write_extract_csv(extract, f"{out}/extract")
    counts = [("extract", extract.count())]
    for name, df in dashboard.dashboard_datasets(extract).items():
        files.write_csv(df, f"{out}/{name}")
        counts.append((name, files.read_csv_text(spark, f"{out}/{name}").count()))
    return _summary(spark, counts, "dataset")


def report_set(detail_view: DataFrame, star: Star) -> dict[str, DataFrame]:
    """The scheduled SQL report set with its default arguments."""
    return {
        "on_time_by_warehouse": reports.on_time_by_warehouse(detail_view),
        "monthly_financials": reports.monthly_financials(detail_view),
        "status_by_region": reports.status_by_region(detail_view),
        "segment_profitability": reports.segment_profitability(detail_view),
        "top_customers": reports.top_customers(detail_view, n=10),
        "transit_delay_by_warehouse": reports.transit_delay_by_warehouse(detail_view),
        "period_summary": reports.period_summary(detail_view, "2026-01-01", "2026-03-31"),
        "status_summary": reports.status_summary(detail_view),
        "inactive_customers": reports.inactive_customers(star.customers, star.shipments, days=30),
    }


def kpi_report_batch(spark: SparkSession, star: Star, out: str) -> DataFrame:
    """Writes the detail view once, then each report as its own Parquet table.

    Returns one row per report with its row count, counted on the written table.
    """
    detail_path = f"{out}/_detail"
    detail.shipment_detail(star).write.mode("overwrite").parquet(detail_path)
    view = spark.read.parquet(detail_path)
    counts = []
    for name, df in report_set(view, star).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return _summary(spark, counts, "report")
