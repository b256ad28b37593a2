"""Results that must not depend on how rows are spread over tasks, at sizes that fill many of them."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightlens.operators import changes
from freightlens.plans import reports
from freightlens.schemas import SHIPMENT_CHANGES, SHIPMENTS


@pytest.fixture(params=["true", "false"])
def many_partitions(spark, request):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_status_history_equals_a_plain_window(spark, many_partitions):
    # 400,000 changes, half of them of one shipment; several share an instant.
    made = spark.range(400_000).select(
        F.col("id").alias("change_id"),
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 5000 + 100).alias("shipment_id"),
        F.timestamp_seconds(1_775_000_000 + F.pmod(F.xxhash64("id"), F.lit(300_000)) * 17).alias("changed_at"),
        F.when(F.col("id") % 50 == 1, "delete").otherwise("update").alias("op"),
    ).withColumn("received_at", F.col("changed_at"))
    given = made.select(*[
        (F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SHIPMENT_CHANGES
    ])
    order = Window.partitionBy("shipment_id").orderBy("changed_at", "change_id")
    expected = made.select(
        "change_id",
        F.lead("changed_at").over(order).alias("to"),
        (F.lead("change_id").over(order).isNull() & (F.col("op") != "delete")).alias("current"),
    )
    found = changes.status_history(given)
    assert found.count() == 400_000
    wrong = found.join(expected, "change_id").where(
        ~F.col("valid_to").eqNullSafe(F.col("to")) | (F.col("is_current") != F.col("current"))
    )
    assert wrong.count() == 0
    assert found.select("is_current", F.spark_partition_id().alias("p")).select("p").distinct().count() > 1


def test_revenue_concentration_equals_a_plain_rank(spark, many_partitions):
    columns = {"customer_id": F.col("id") % 50_000, "shipment_date": F.to_date(F.lit("2026-01-05")),
               "delivery_status": F.lit("Delivered"), "freight_revenue_inr": F.pmod(F.xxhash64("id"), F.lit(90_000)) / 7}
    ships = spark.range(120_000).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SHIPMENTS])
    per = sorted((r[1] for r in ships.groupBy("customer_id").agg(F.sum("freight_revenue_inr")).collect()), reverse=True)
    (row,) = reports.customer_revenue_concentration(ships).collect()
    assert (row.customers, row.total_revenue) == (50_000, sum(per))
    for share, n in ((row.top1_share_pct, 500), (row.top5_share_pct, 2500), (row.top20_share_pct, 10_000)):
        assert share == pytest.approx(float(sum(per[:n]) * 100 / sum(per)), abs=0.06)
