"""The risk that a customer stops shipping, learned from what happened after earlier days.

For several earlier cutoffs, customers are described by their shipments before
the cutoff and labelled by whether any followed in the next days. The model
fitted to these examples then scores customers as of the real cutoff, so
nothing dated from it on is ever read. All cutoffs are counted in one pass over
the fact, one row per customer from the partial aggregate on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 30
EARLIER_CUTOFFS = 6
RECENT_DAYS = (30, 90, 365)
FEATURES = ("idle_days", "known_days", "shipments", *(f"last_{n}" for n in RECENT_DAYS))


def _described(cutoff: dt.date, horizon: int) -> Column:
    """A customer's shipments before ``cutoff``, and whether any is dated within the horizon from it on."""
    day = F.col("shipment_date")
    before = day < F.lit(cutoff)
    recent = [F.count_if(before & (day >= F.lit(cutoff - dt.timedelta(days=n)))).alias(f"last_{n}") for n in RECENT_DAYS]
    return F.struct(
        F.datediff(F.lit(cutoff), F.max(F.when(before, day))).alias("idle_days"),
        F.datediff(F.lit(cutoff), F.min(F.when(before, day))).alias("known_days"),
        F.count_if(before).alias("shipments"),
        *recent,
        (F.count_if(day.between(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=horizon)))) == 0).cast("double").alias("label"),
    )


def customer_examples(shipments: DataFrame, cutoff: str | dt.date, horizon: int = HORIZON_DAYS,
                      earlier: int = EARLIER_CUTOFFS) -> DataFrame:
    """customer_id, age (0 for ``cutoff``, then earlier cutoffs), the features, and the label of earlier cutoffs.

    Only shipments dated before ``cutoff`` are read.
    """
    last = dt.date.fromisoformat(str(cutoff))
    days = [last - dt.timedelta(days=(horizon + 1) * age) for age in range(earlier + 1)]
    known = shipments.filter((F.col("shipment_date") < F.lit(last)) & F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(F.array(*[_described(day, horizon) for day in days]).alias("ages"))
    rows = per_customer.select("customer_id", F.posexplode("ages").alias("age", "x")).filter("x.shipments > 0")
    counts = [F.log1p(F.col(f"x.{name}").cast("double")).alias(name) for name in FEATURES]
    return rows.select("customer_id", "age", *counts, F.when(F.col("age") > 0, F.col("x.label")).alias("label"))


def inactivity_risk(customers: DataFrame, shipments: DataFrame, cutoff: str | dt.date = "2026-03-01") -> DataFrame:
    """customer_id and inactive_probability of each customer who shipped before ``cutoff``.

    The probability is that no shipment is dated from the cutoff to 30 days
    after it. Without earlier examples to learn from, it is 0.5.
    """
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vectors.transform(customer_examples(shipments, cutoff))
    training = examples.filter("age > 0")
    scored = examples.filter("age = 0").join(customers.select("customer_id"), "customer_id")
    if training.isEmpty():
        return scored.select("customer_id", F.lit(0.5).alias("inactive_probability"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(training.select("features", "label"))
    return model.transform(scored).select("customer_id", vector_to_array("probability")[1].alias("inactive_probability"))
