"""Double bookings, reopened shipments, misspelt categories and inactive customers on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import backlog, inactivity, repair, review
from freightlens.sources.tables import read_star
from tests import fixtures
from tests.test_changes import T0, _change


def _booking(sid, day, revenue, value="100.00", customer=1, status="Delivered"):
    row = list(fixtures.shipment_rows()[0])
    row[0], row[1], row[4], row[7], row[8], row[9] = sid, dt.date(2026, 1, day), customer, status, D(value), D(revenue)
    return tuple(row)


def test_double_bookings(spark):
    rows = [
        _booking(1, 1, "100.00"), _booking(1, 1, "100.00"), _booking(2, 4, "99.00"),  # three days and exactly 1% apart
        _booking(3, 5, "98.99"), _booking(4, 4, "100.00", customer=2), _booking(5, 4, "100.00", status="Cancelled"),
        _booking(6, 1, "100.00", value="98.99"), _booking(7, 1, "0.00"), _booking(8, 1, "0.00"),
    ]
    got = sorted(map(tuple, review.double_bookings(fixtures.shipments_df(spark, rows)).collect()))
    assert got == [(1, 2, 1, D("99.00")), (2, 3, 1, D("98.99"))]


def test_reopened_shipments(spark):
    feed = [
        _change(1, "update", 1, 10, status="In Transit"),  # stored as Delivered
        _change(2, "update", 1, 20, status="Delivered"), _change(3, "update", 1, 40, status="In Transit"),
        _change(4, "update", 2, 10, received=90, status="Returned"), _change(5, "update", 2, 11, status="In Transit"),
        _change(6, "delete", 3, 10), _change(7, "insert", 3, 11, status="In Transit"),
        _change(8, "update", 6, 5, status="In Transit"), _change(9, "insert", 90, 5, status="In Transit"),
    ]
    found = review.reopened_shipments(fixtures.shipments_df(spark), spark.createDataFrame(feed, schemas.SHIPMENT_CHANGES))
    at = [T0 + dt.timedelta(minutes=m) for m in (10, 20, 40, 11)]
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "Delivered", None, at[0], at[1]), (1, 3, "Delivered", "scanner", at[2], None), (2, 5, "Returned", "scanner", at[3], None),
    ]


def test_repaired_star_lists_only_what_has_no_repair(spark, odd):
    star = read_star(spark, odd)
    before = repair.misspelt_values(star).collect()
    fixed = repair.repaired(star)
    after = repair.misspelt_values(fixed).collect()
    assert any(r["repaired_value"] for r in before)
    assert sorted(after) == sorted(r for r in before if r["repaired_value"] is None)
    assert fixed.shipments.count() == star.shipments.count() and fixed.shipments.columns == star.shipments.columns


def _auc(rows) -> float:
    gone, here = ([r["p"] for r in rows if r["gone"] == g] for g in (True, False))
    return sum((a > b) + (a == b) / 2 for a in gone for b in here) / (len(gone) * len(here))


@pytest.mark.parametrize("cutoff", ["2026-03-01", "2025-06-15"])
def test_inactivity_is_foreseen_without_later_rows(spark, medium, cutoff):
    star = read_star(spark, medium)
    scored = inactivity.inactivity_risk(star.customers, star.shipments, cutoff)
    until = F.date_add(F.lit(cutoff).cast("date"), 30)
    later = star.shipments.filter(F.col("shipment_date").between(F.lit(cutoff).cast("date"), until)).select("customer_id").distinct()
    rows = scored.join(later.withColumn("seen", F.lit(1)), "customer_id", "left").select(
        "customer_id", F.col("inactive_probability").alias("p"), F.col("seen").isNull().alias("gone")).collect()
    gone = sum(r["gone"] for r in rows)
    assert all(0 <= r["p"] <= 1 for r in rows) and len({r["customer_id"] for r in rows}) == len(rows)
    assert min(gone, len(rows) - gone) < 30 or _auc(rows) >= 0.55
    known = star.shipments.filter(F.col("shipment_date") < cutoff)
    again = {r["customer_id"]: r["inactive_probability"] for r in inactivity.inactivity_risk(star.customers, known, cutoff).collect()}
    assert again == pytest.approx({r["customer_id"]: r["p"] for r in rows})


def test_inactivity_without_earlier_shipments(spark):
    star = fixtures.star(spark)
    assert inactivity.inactivity_risk(star.customers, star.shipments, "2020-01-01").collect() == []
    got = inactivity.inactivity_risk(star.customers, star.shipments, "2025-12-31").collect()
    assert [tuple(r) for r in got] == [(1, 0.5)]


def test_backlog_at_departure(spark):
    # Shipment 6 is in transit from site 3 before all changes; the others set out from site 1.
    feed = [
        _change(1, "insert", 50, 0, status="In Transit"), _change(2, "insert", 51, 0, status="In Transit"),
        _change(3, "update", 50, 30, status="Delivered"), _change(4, "insert", 52, 30, status="In Transit"),
        _change(5, "update", 51, 90, status="Delayed"), _change(6, "delete", 52, 95), _change(7, "insert", 53, 200, status="Delivered"),
        _change(8, "update", 99, 1, status="In Transit"), _change(9, "update", 99, 1, status="Delivered"),
    ]
    changes = spark.createDataFrame(feed, schemas.SHIPMENT_CHANGES)
    got = {r["shipment_id"]: (r["outcome"], r["backlog"]) for r in backlog.departures(fixtures.shipments_df(spark), changes).collect()}
    assert got == {50: ("Delivered", 2), 51: ("Delayed", 2), 52: (None, 2), 53: ("Delivered", 0)}
    assert [tuple(r) for r in backlog.delays_by_site_backlog(fixtures.shipments_df(spark), changes).collect()] == [(1, 2, 1, 1.0, 2.0)]
