"""Further reports over the six hand-built shipments, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from freightlens.operators import changes
from freightlens.plans import dashboard, detail, reports
from tests import fixtures


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _detail(spark):
    return detail.shipment_detail(fixtures.star(spark))


def _extract(spark):
    return detail.flat_extract(fixtures.star(spark))


def test_monthly_financials_grow_within_a_site(spark):
    assert _rows(reports.monthly_financials_by_warehouse(_detail(spark))) == [
        ("W1", "Dec-2025", D("200.00"), D("50.00"), 25.0, None, None),
        ("W1", "Jan-2026", D("400.00"), D("49.00"), 12.3, D("200.00"), 100.0),
        ("W2", "Jan-2026", D("100.00"), D("-10.00"), -10.0, None, None),
        ("W2", "Mar-2026", D("200.00"), D("51.00"), 25.5, D("100.00"), 100.0),
        ("W3", "Mar-2026", D("100.00"), D("50.00"), 50.0, None, None),
    ]


def test_top_customers_rank_within_their_segment(spark):
    got = {(r["customer_segment"], r["customer_name"], r["total_profit"], r["rnk"])
           for r in reports.top_customers_by_segment(_detail(spark), n=3).collect()}
    assert got == {("Retail", "C1", D("100.00"), 1), ("Wholesale", "C2", D("100.00"), 1),
                   ("Enterprise", "C3", D("-10.00"), 1)}


def test_on_time_by_site_and_month(spark):
    assert _rows(reports.on_time_by_warehouse_month(_detail(spark))) == [
        ("W1", "2025-12", 1, 1, 100.0), ("W1", "2026-01", 1, 0, 0.0), ("W1", "2026-02", 1, 0, 0.0),
        ("W2", "2026-01", 1, 0, 0.0), ("W2", "2026-03", 1, 1, 100.0),
    ]


def test_quarterly_summary(spark):
    assert _rows(reports.quarterly_summary(_detail(spark))) == [
        (2025, 4, "South", 1, D("200.00"), D("50.00"), 25.0, 100.0),
        (2026, 1, "South", 2, D("400.00"), D("49.00"), 12.3, 0.0),
        (2026, 1, "West", 3, D("400.00"), D("91.00"), 22.8, 50.0),
    ]


def test_status_by_month_counts_each_status(spark):
    got = [(r["delivered"], r["delayed"], r["in_transit"], r["cancelled"], r["returned"], r["total"])
           for r in reports.status_by_month(_detail(spark)).collect()]
    assert got == [(1, 0, 0, 0, 0, 1), (0, 1, 0, 0, 1, 2), (0, 0, 0, 1, 0, 1), (1, 0, 1, 0, 0, 2)]


def test_customer_profitability(spark):
    assert sorted(_rows(reports.customer_profitability(_extract(spark)))) == [
        (1, "C1", "Retail", 2, D("300.00"), D("100.00"), 33.3, 100.0),
        (2, "C2", "Wholesale", 2, D("600.00"), D("100.00"), 16.7, 50.0),
        (3, "C3", "Enterprise", 2, D("100.00"), D("-10.00"), -10.0, 0.0),
    ]


def test_warehouse_scorecard(spark):
    assert _rows(reports.warehouse_scorecard(_extract(spark))) == [
        (1, "W1", 3, 33.3, 1.75, D("600.00"), D("99.00"), 16.5),
        (2, "W2", 2, 50.0, 0.0, D("300.00"), D("41.00"), 13.7),
        (3, "W3", 1, None, None, D("100.00"), D("50.00"), 50.0),
    ]


def test_segment_region_matrix_and_segment_margin(spark):
    assert _rows(reports.segment_region_matrix(_extract(spark))) == [
        ("Enterprise", "North", 2, D("100.00"), D("-10.00"), -10.0),
        ("Retail", "South", 2, D("300.00"), D("100.00"), 33.3),
        ("Wholesale", "West", 2, D("600.00"), D("100.00"), 16.7),
    ]
    assert _rows(dashboard.segment_margin(_extract(spark))) == [
        ("Retail", D("300.00"), D("100.00"), 33.3),
        ("Wholesale", D("600.00"), D("100.00"), 16.7),
        ("Enterprise", D("100.00"), D("-10.00"), -10.0),
    ]


def test_loss_making_shipments(spark):
    assert _rows(reports.loss_making_shipments(_detail(spark))) == [("W2", "Returned", 1, D("-10.00"))]


def test_rolling_revenue_takes_thirty_days(spark):
    got = sorted(_rows(reports.rolling_revenue_by_warehouse(fixtures.shipments_df(spark))))
    assert got == [
        (1, dt.date(2025, 12, 30), D("200.00"), D("200.00")),
        (1, dt.date(2026, 1, 15), D("400.00"), D("600.00")),
        (1, dt.date(2026, 2, 28), D("0.00"), D("0.00")),
        (2, dt.date(2026, 1, 31), D("100.00"), D("100.00")),
        (2, dt.date(2026, 3, 1), D("200.00"), D("300.00")),  # the 30th day
        (3, dt.date(2026, 3, 31), D("100.00"), D("100.00")),
    ]


def test_customer_cohorts(spark):
    assert _rows(reports.customer_cohorts(fixtures.shipments_df(spark))) == [
        ("2025-12", 0, 1, 1), ("2025-12", 3, 1, 1), ("2026-01", 0, 2, 2), ("2026-01", 1, 2, 1), ("2026-01", 2, 2, 1),
    ]


def test_trends_and_load_summary(spark):
    assert _rows(dashboard.monthly_trend(_extract(spark))) == [
        ("2025-12", D("200.00"), D("50.00")), ("2026-01", D("500.00"), D("39.00")), ("2026-03", D("300.00"), D("101.00")),
    ]
    assert _rows(dashboard.month_of_year_trend(_extract(spark))) == [
        (1, "profit", D("39.00")), (1, "revenue", D("500.00")), (2, "profit", D("0.00")), (2, "revenue", D("0.00")),
        (3, "profit", D("101.00")), (3, "revenue", D("300.00")), (12, "profit", D("50.00")), (12, "revenue", D("200.00")),
    ]
    assert _rows(dashboard.load_summary(fixtures.shipments_df(spark))) == [(40.0, D("1000.00"), D("190.00"), 20.6)]


def test_delay_share_by_site_and_month(spark):
    assert _rows(reports.delay_share_by_warehouse_month(_detail(spark))) == [
        ("W1", "2025-12", 1, 0, 0.0), ("W1", "2026-01", 1, 1, 100.0), ("W2", "2026-03", 1, 0, 0.0),
    ]


def test_revenue_concentration_has_one_top_customer_at_least(spark):
    assert _rows(reports.customer_revenue_concentration(fixtures.shipments_df(spark))) == [
        ("2025-Q4", 1, D("200.00"), 100.0, 100.0, 100.0), ("2026-Q1", 3, D("800.00"), 75.0, 75.0, 75.0),
    ]


def test_site_delay_alerts_need_three_earlier_months(spark):
    line = "{},2025-{:02d}-10,2025-{:02d}-12,{},1,2.0,2.0,{},10.00,5.00,4.00,1.00,20.00,1"
    site_1 = [line.format(m, m, m, 1, "Delayed" if m in (2, 5) else "Delivered") for m in (1, 2, 3, 5)]
    site_2 = [line.format(10 + m, m, m, 2, "Delayed" if m == 3 else "Delivered") for m in (1, 2, 3)]
    made = fixtures.shipments_df(spark, fixtures.shipment_rows("\n".join(site_1 + site_2)))
    got = _rows(reports.site_delay_alerts(detail.shipment_detail(fixtures.star(spark, made))))
    assert got == [("W1", "2025-05", 100.0, 33.3, 66.7)]


def test_customer_delay_exposure(spark):
    assert _rows(reports.customer_delay_exposure(_extract(spark))) == [
        (1, "C1", "2025-Q4", D("200.00"), D("0.00"), 0.0), (1, "C1", "2026-Q1", D("100.00"), D("0.00"), 0.0),
        (2, "C2", "2026-Q1", D("600.00"), D("400.00"), 66.7), (3, "C3", "2026-Q1", D("100.00"), D("0.00"), 0.0),
    ]


def test_deduplication_sets_conflicting_versions_aside(spark, tmp_path):
    one, two, three = fixtures.shipment_rows()[:3]
    other = (*two[:7], "Returned", *two[8:])
    nameless = (None, *three[1:])
    made = fixtures.shipments_df(spark, [one, one, two, two, other, three, nameless, nameless])
    root = str(tmp_path / "deduped")
    changes.write_deduped(made.repartition(4), root)
    assert sorted(_rows(changes.read_deduped(spark, root))) == [one, three]
    aside = {(r["shipment_id"], r["delivery_status"], r["copies"]) for r in changes.read_conflicting(spark, root).collect()}
    assert aside == {(2, "Delayed", 2), (2, "Returned", 1), (None, "Returned", 2)}
    changes.write_deduped(made.limit(0), root)
    assert changes.read_deduped(spark, root).count() == 0


def test_in_transit_by_day_counts_the_days_before_delivery(spark):
    day = lambda d: dt.date(2026, 1, d)
    rows = [
        (1, day(1), day(3), "Delivered", D(10)), (1, day(2), day(9), "Delayed", None), (1, day(4), day(4), "Returned", D(5)),
        (2, day(3), None, "In Transit", D(7)), (2, day(5), day(6), "Cancelled", D(9)),
    ]
    facts = spark.createDataFrame(
        rows, "warehouse_id long, shipment_date date, delivery_date date, delivery_status string, shipment_value_inr decimal(12,2)"
    )
    got = sorted((r[0], r[1].day, r[2], r[3] and int(r[3])) for r in reports.in_transit_by_day(facts).collect())
    assert got == [
        (1, 1, 1, 10), (1, 2, 2, 10), (1, 3, 1, None), (1, 4, 1, None), (1, 5, 1, None), (2, 3, 1, 7), (2, 4, 1, 7), (2, 5, 1, 7),
    ]
