"""Carrier files loaded under all constraints. The lines are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from freightlens import schemas
from freightlens.operators import carrier_load
from tests import fixtures

GOOD = {
    "shipment_id": "100", "shipment_date": "2026-01-02", "warehouse_id": "1", "customer_id": "1", "planned_transit_days": "2.0",
    "actual_transit_days": "2.0", "delivery_status": "Delivered", "shipment_value_inr": "10.00", "freight_revenue_inr": "5.00",
    "operational_cost_inr": "4.00", "profit_inr": "1.00", "profit_margin_pct": "20.00", "on_time_flag": "1", "delivery_date": "2026-01-04",
}


def lines(spark, rows: list[tuple[str, int, dict]]):
    return spark.createDataFrame([(f, n, *{**GOOD, **changed}.values()) for f, n, changed in rows], schemas.CARRIER_LINES)


FEED = [
    ("a.csv", 2, {}),
    ("a.csv", 10, {"freight_revenue_inr": " 5.0 ", "shipment_id": "+100"}),  # the same values in other spelling
    ("a.csv", 3, {"shipment_date": "2026-02-30", "on_time_flag": "true"}),
    ("a.csv", 4, {"shipment_id": "101", "warehouse_id": "77"}),
    ("b.csv", 2, {}),
    ("b.csv", 3, {"shipment_id": "1"}),  # the fact holds this id
    ("b.csv", 4, {"shipment_id": "102"}),
    ("b.csv", 5, {"shipment_id": "102", "freight_revenue_inr": "6.00"}),  # two versions of one id
    ("b.csv", 6, {"shipment_id": "103", "freight_revenue_inr": "7.50"}),
    ("c.csv", 2, {"shipment_id": "102"}),
]


def test_every_line_has_one_outcome(spark, tmp_path):
    star = fixtures.star(spark)
    receipts = []
    for run in ("first", "again"):
        out = str(tmp_path / run)
        receipts.append(sorted(map(tuple, carrier_load.load(spark, lines(spark, FEED).repartition(3), star, out).collect())))
        loaded = spark.read.parquet(f"{out}/shipments").filter("shipment_id >= 100").collect()
        assert sorted((r["shipment_id"], r["freight_revenue_inr"]) for r in loaded) == [(100, D("5.00")), (103, D("7.50"))]
        assert spark.read.parquet(f"{out}/shipments").count() == star.shipments.count() + 2
        reasons = {(r["source_file"], r["line_no"]): r["reasons"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
        assert reasons == {
            ("a.csv", 3): ["on_time_flag_unparsed", "shipment_date_unparsed"],
            ("a.csv", 4): ["warehouse_id_unknown"],
            ("b.csv", 3): ["shipment_id_in_fact"],
            ("b.csv", 4): ["shipment_id_repeated"],
            ("b.csv", 5): ["shipment_id_repeated"],
        }
    assert receipts[0] == receipts[1] == [
        ("a.csv", 4, 1, 1, 1, 1, D("5.00")),
        ("b.csv", 5, 0, 1, 3, 1, D("7.50")),
        ("c.csv", 1, 0, 1, 0, 0, D("0.00")),
    ]


def test_no_lines_give_no_receipt_and_the_same_fact(spark, tmp_path):
    star = fixtures.star(spark)
    assert carrier_load.load(spark, lines(spark, FEED).limit(0), star, str(tmp_path / "out")).collect() == []
    assert spark.read.parquet(str(tmp_path / "out" / "shipments")).count() == star.shipments.count()
