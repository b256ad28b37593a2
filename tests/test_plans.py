"""Physical plans have the shape the scale design relies on."""

from __future__ import annotations

import os

import pytest

from freightlens import jobs
from freightlens.operators import changes
from freightlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["on_time_by_warehouse", "monthly_financials", "status_by_region", "segment_profitability",
           "top_customers", "transit_delay_by_warehouse", "period_summary", "status_summary",
           "inactive_customers", "kpi_tiles", "measures_by", "customer_cohorts", "rolling_revenue_by_warehouse",
           "stored_value_audit", "parse_shipment_csv", "check_foreign_keys", "apply_shipment_changes"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_inactive_customers_is_an_anti_join(spark, small):
    assert "LeftAnti" in _plan(jobs.inactive_customers(spark, small))


def test_top_customers_limits_ranks_before_the_global_window(spark, small):
    plan = jobs.top_customers(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_period_filter_and_pruning_reach_the_scan(spark, small):
    plan = _plan(jobs.period_summary(spark, small))
    assert "PushedFilters: [IsNotNull(shipment_date), GreaterThanOrEqual(shipment_date,2026-01-01)" in plan
    scan = [line for line in plan.splitlines() if "shipments.parquet" in line][0]
    assert "profit_margin_pct" not in scan and "planned_transit_days" not in scan


def test_site_dimension_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(jobs.on_time_by_warehouse(spark, small))


def test_hot_customer_join_is_split_when_not_broadcast(spark):
    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = jobs.segment_profitability(spark, large)
        df.collect()
        assert "SortMergeJoin(skew=true)" in _plan(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_the_fact_is_read_once_where_two_steps_need_it(spark, small):
    heavy = jobs.approx_heavy_customers(spark, small)
    versions = changes.conflicting_versions(read_table(spark, small, "shipments"))
    for df in (heavy, versions):
        df.collect()
        assert "ReusedExchange" in _plan(df)
    assert _plan(jobs.revenue_forecast(spark, small)).count("FileScan") == 1
