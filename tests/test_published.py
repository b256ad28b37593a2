"""Published monthly figures and the calendar. The change messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from freightlens import schemas
from freightlens.operators import changes
from freightlens.plans import published
from tests import fixtures
from tests.test_changes import _change


def _files(path: str) -> dict[str, int]:
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(path) for name in names if "month=" in folder
    }


def test_only_restated_months_are_written_anew(spark, tmp_path):
    path, star = str(tmp_path / "figures"), fixtures.star(spark)
    published.publish(published.month_figures(star), path)
    first = _files(path)
    # Shipment 5 leaves March with its 200 for 10 at the 30th; shipment 3 of January is deleted; 60 is new.
    feed = spark.createDataFrame(
        [_change(1, "update", 5, 1), _change(2, "delete", 3, 1), _change(3, "insert", 60, 1, revenue="7.00")], schemas.SHIPMENT_CHANGES
    )
    restated = published.restatement(star, feed)
    got = {r["month"]: tuple(r)[1:] for r in restated.collect()}
    assert got == {
        "2025-12": (D("200.00"), D("200.00"), D("0.00"), D("50.00"), D("50.00"), D("0.00")),
        "2026-01": (D("500.00"), D("400.00"), D("-100.00"), D("39.00"), D("49.00"), D("10.00")),
        "2026-03": (D("300.00"), D("117.00"), D("-183.00"), D("101.00"), D("65.00"), D("-36.00")),
    }
    assert published.refresh(spark, restated, path) == ["2026-01", "2026-03"]
    second = _files(path)
    same = {p for p in first if second.get(p) == first[p]}
    assert {os.path.basename(os.path.dirname(p)) for p in same} == {"month=2025-12"}
    assert {r["month"]: r["total_revenue"] for r in published.published(spark, path).collect()} == {
        "2025-12": D("200.00"), "2026-01": D("400.00"), "2026-03": D("117.00")}
    assert published.refresh(spark, restated, path) == [] and _files(path) == second
    merged = fixtures.star(spark, changes.apply_changes(star.shipments, feed))
    assert sorted(map(tuple, published.month_figures(merged).collect())) == sorted(map(tuple, published.published(spark, path).collect()))
