"""Reports over six hand-built shipments, with answers worked out by hand.

These also pin down row order, which the multiset comparisons do not.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from freightlens.plans import dashboard, detail, reports
from tests import fixtures


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _detail(spark):
    return detail.shipment_detail(fixtures.star(spark))


def test_on_time_counts_cancelled_as_late(spark):
    got = _rows(reports.on_time_by_warehouse(_detail(spark)))
    assert got == [("W2", 2, 1, 50.0), ("W1", 3, 1, 33.3)]


def test_monthly_financials_cross_year_and_skip_absent_month(spark):
    got = _rows(reports.monthly_financials(_detail(spark)))
    assert got == [
        ("Dec-2025", D("200.00"), D("50.00"), 25.0, None, None),
        ("Jan-2026", D("500.00"), D("39.00"), 7.8, D("300.00"), 150.0),
        ("Mar-2026", D("300.00"), D("101.00"), 33.7, D("-200.00"), -40.0),
    ]


def test_status_by_region_zero_not_null(spark):
    got = _rows(reports.status_by_region(_detail(spark)))
    assert got == [("South", 1, 1, 0, 1, 0, 3), ("West", 1, 0, 1, 0, 1, 3)]


def test_segment_profitability_counts_in_transit(spark):
    got = _rows(reports.segment_profitability(_detail(spark)))
    assert got == [
        ("Retail", D("300.00"), D("100.00"), 33.3),
        ("Wholesale", D("600.00"), D("100.00"), 16.7),
        ("Enterprise", D("100.00"), D("-10.00"), -10.0),
    ]


def test_top_customers_ties_and_gaps(spark):
    got = sorted(_rows(reports.top_customers(_detail(spark), n=10)))
    assert got == [("C1", "Retail", D("100.00"), 1), ("C2", "Wholesale", D("100.00"), 1),
                   ("C3", "Enterprise", D("-10.00"), 3)]
    assert len(reports.top_customers(_detail(spark), n=1).collect()) == 2


def test_transit_delay_excludes_returned(spark):
    got = _rows(reports.transit_delay_by_warehouse(_detail(spark)))
    assert got == [("W1", 2.95, 4.7, 1.75), ("W2", 1.0, 1.0, 0.0)]


def test_period_summary_inclusive_and_half_up(spark):
    got = _rows(reports.period_summary(_detail(spark), "2026-01-15", "2026-03-31"))
    assert got == [
        ("W1", 2, D("400.00"), D("49.00"), 12.3, 0.0),
        ("W2", 2, D("300.00"), D("41.00"), 13.7, 50.0),
        ("W3", 1, D("100.00"), D("50.00"), 50.0, None),
    ]


def test_status_summary_region_filter(spark):
    got = _rows(reports.status_summary(_detail(spark), region="West"))
    assert got == [
        ("W2", "West", "Delivered", 1, D("200.00")),
        ("W2", "West", "Returned", 1, D("100.00")),
        ("W3", "West", "In Transit", 1, D("100.00")),
    ]
    both = _rows(reports.status_summary(_detail(spark), warehouse="W3", region="West"))
    assert both == [("W3", "West", "In Transit", 1, D("100.00"))]
    assert reports.status_summary(_detail(spark), warehouse="W3", region="South").count() == 0


def test_inactive_customers_cutoff_inclusive_and_never_shipped(spark):
    s = fixtures.star(spark)
    got = sorted(_rows(reports.inactive_customers(s.customers, s.shipments, days=30)))
    assert got == [("C3", "Enterprise"), ("C4", "Retail")]


def test_inactive_customers_without_dated_shipments_returns_everyone(spark):
    s = fixtures.star(spark)
    undated = s.shipments.withColumn("shipment_date", s.shipments["shipment_date"].cast("string").cast("date"))
    undated = undated.filter("false")
    assert reports.inactive_customers(s.customers, undated).count() == 4


def test_customer_activity_agrees_with_inactive_customers(spark):
    s = fixtures.star(spark)
    act = {r["customer_id"]: r for r in reports.customer_activity(s.customers, s.shipments).collect()}
    assert {cid for cid, r in act.items() if not r["active_30d"]} == {3, 4}
    assert act[4]["shipments"] == 0 and act[4]["days_since_last"] is None
    assert act[2]["days_since_last"] == 30


def test_kpi_tiles_mean_of_row_margins_and_labels(spark):
    got = dashboard.kpi_tiles(detail.flat_extract(fixtures.star(spark))).first()
    assert (got["total_shipments"], got["on_time_pct"], got["total_revenue"], got["avg_margin_pct"]) == (
        6, 40.0, D("1000.00"), 20.6)
    assert (got["shipments_label"], got["on_time_label"], got["revenue_label"], got["margin_label"]) == (
        "6", "40.0%", "0.00M", "20.6%")


def test_status_distribution_fixed_order_with_zero(spark):
    rows = fixtures.shipment_rows()[:5]
    ext = detail.flat_extract(fixtures.star(spark, fixtures.shipments_df(spark, rows)))
    got = _rows(dashboard.status_distribution(ext))
    assert got == [("Delivered", 2), ("Delayed", 1), ("In Transit", 0), ("Returned", 1), ("Cancelled", 1)]


def test_volume_share_whole_percent(spark):
    got = _rows(dashboard.volume_by_region(detail.flat_extract(fixtures.star(spark))))
    assert got == [("South", 3, 50), ("West", 3, 50)]


def test_invariants_between_reports(spark):
    d = _detail(spark)
    for r in reports.status_by_region(d).collect():
        assert r["delivered"] + r["delayed"] + r["in_transit"] + r["cancelled"] + r["returned"] <= r["total"]
    r2 = {r["warehouse_name"]: r["on_time_pct"] for r in reports.on_time_by_warehouse(d).collect()}
    b4 = {r["warehouse_name"]: r["on_time_pct"]
          for r in dashboard.on_time_rate_by_warehouse(detail.flat_extract(fixtures.star(spark))).collect()}
    assert r2 == b4
    r3 = sum(r["total_revenue"] for r in reports.monthly_financials(d).collect())
    b2 = sum(r["revenue"] for r in dashboard.monthly_trend(detail.flat_extract(fixtures.star(spark))).collect())
    assert r3 == b2


def test_results_survive_repartitioning(spark):
    s = fixtures.star(spark)
    moved = fixtures.star(spark, s.shipments.repartition(7))
    assert sorted(_rows(reports.segment_profitability(detail.shipment_detail(moved)))) == sorted(
        _rows(reports.segment_profitability(detail.shipment_detail(s))))


def test_measures_by_any_dimension_and_rejects_unknown_names(spark):
    ext = detail.flat_extract(fixtures.star(spark))
    got = _rows(dashboard.measures_by(ext, ["customer_segment"], ["sum_freight_revenue", "delayed_count",
                                                                   "blended_margin"]))
    assert got == [("Enterprise", D("100.00"), 0, -0.1), ("Retail", D("300.00"), 0, 0.3333),
                   ("Wholesale", D("600.00"), 1, 0.1667)]
    with pytest.raises(ValueError):
        dashboard.measures_by(ext, ["warehouse_id"])
    with pytest.raises(ValueError):
        dashboard.measures_by(ext, ["state"], ["median_profit"])
