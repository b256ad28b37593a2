"""Batches write their outputs, and a re-run replaces them rather than adding to them."""

from __future__ import annotations
from freightlens.plans import batch
from freightlens.sources.tables import read_star


def test_kpi_report_batch_writes_each_report(spark, small, tmp_path):
    star = read_star(spark, small)
    out = str(tmp_path / "reports")
    first = {r["report"]: r["rows"] for r in batch.kpi_report_batch(spark, star, out).collect()}
    again = {r["report"]: r["rows"] for r in batch.kpi_report_batch(spark, star, out).collect()}
    assert first == again and len(first) == 9
    for name, rows in first.items():
        assert spark.read.parquet(f"{out}/{name}").count() == rows
