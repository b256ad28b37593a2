"""Learned analytics over the shipment star: customer segments by behaviour,
delay risk, transit time and a revenue forecast.

Features are built with DataFrame expressions and joins; models are
Spark ML estimators trained on the cluster (tree-aggregated gradients for
the linear models), so training reads whole tables without pulling rows to
the driver. Only fitted parameters (a handful of coefficients or centres)
ever reach the driver.

Booking-time attributes only: ship date (month, weekday), site, customer
and its segment and region, planned transit days and declared value. The
outcome columns (status, actual days, delivery date, flag, revenue, cost,
profit) never enter a feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_index, month_period
from freightlens.session import ensure_checkpoint_dir

SPLIT_DATE = "2026-01-01"
FINISHED = ("Delivered", "Delayed")


# --- Customer behaviour clusters ----------------------------------------------------

FEATURES = ("f_volume", "f_revenue", "f_delay_share", "f_margin")


def customer_features(shipments: DataFrame) -> DataFrame:
    """Per customer: ln(1 + rows), ln(1 + revenue), share of Delayed rows, mean margin / 100."""
    rows = shipments.filter(F.col("customer_id").isNotNull())
    margin = F.try_divide(F.sum("profit_margin_pct"), F.count("profit_margin_pct").cast("decimal(20,0)"))
    g = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("freight_revenue_inr").alias("revenue"),
        F.count_if(F.col("delivery_status") == "Delayed").alias("delayed"),
        margin.alias("margin"),
    )
    return g.select(
        "customer_id",
        F.log1p(F.col("n").cast("double")).alias("f_volume"),
        F.log1p(F.coalesce(F.col("revenue"), F.lit(0)).cast("double")).alias("f_revenue"),
        (F.col("delayed") / F.col("n")).alias("f_delay_share"),
        F.coalesce(F.col("margin").cast("double") / 100, F.lit(0.0)).alias("f_margin"),
    )


def standardise(features: DataFrame, columns=FEATURES) -> DataFrame:
    """Each feature to mean 0 and population standard deviation 1 (0 when constant).

    Means and deviations come from one global aggregate; its single row of
    2 x features numbers is the only data brought to the driver.
    """
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    scaled = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None or s == 0:
            scaled.append(F.lit(0.0).alias(c))
        else:
            scaled.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    others = [c for c in features.columns if c not in columns]
    return features.select(*others, *scaled)


def _sq_distance(centre: list[float], columns=FEATURES) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, centre)), F.lit(0.0))


def nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lowest cluster number."""
    dists = [_sq_distance(c) for c in centres]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(centres)):
        best = F.when(dists[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dists[i])
    return best.cast("int")


def _initial_centres(points: DataFrame, k: int, seed: int = 7) -> list[list[float]]:
    """Centres from Spark ML's k-means (k-means|| seeding, run to convergence on the
    cluster); the exact fixed-point rounds below then only confirm or polish them."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="_features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:
        gap = F.least(*[_sq_distance(c) for c in centres]) if len(centres) > 1 else _sq_distance(centres[0])
        far = points.orderBy(F.desc(gap), "customer_id").select(*FEATURES).first()
        centres.append(list(far))
    return centres


def lloyd(points: DataFrame, k: int = 4, max_rounds: int = 200) -> DataFrame:
    """Lloyd's k-means run to a fixed point: every point is nearest its own cluster's mean.

    Each round is one distributed aggregate that assigns every point to the
    current centres and, in the same pass, takes the members' means and counts
    points whose assignment differs from the previous round's. When nothing
    moved, the current centres are the means of their members. Only the k
    centres reach the driver. An emptied cluster is reseeded at the point
    farthest from its old centre.
    """
    centres = _initial_centres(points, k)
    previous = None
    for _ in range(max_rounds):
        cluster = nearest(centres)
        moved = F.lit(True) if previous is None else cluster != nearest(previous)
        rows = (
            points.select(cluster.alias("cluster"), moved.alias("moved"), *FEATURES)
            .groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in FEATURES], F.count_if("moved").alias("moved"))
            .collect()
        )
        means = {r["cluster"]: [r[c] for c in FEATURES] for r in rows}
        if previous is not None and len(means) == k and sum(r["moved"] for r in rows) == 0:
            break
        new = []
        for i in range(k):
            if i in means:
                new.append(means[i])
            else:
                far = points.orderBy(F.desc(_sq_distance(centres[i])), "customer_id").select(*FEATURES).first()
                new.append(list(far))
        previous, centres = centres, new
    else:
        raise RuntimeError(f"k-means reached no fixed point in {max_rounds} rounds; raise max_rounds")
    return points.withColumn("cluster", nearest(centres))


def customer_clusters(shipments: DataFrame, k: int = 4) -> DataFrame:
    """Four behaviour clusters of customers (volume, revenue, delay share, margin)."""
    points = standardise(customer_features(shipments)).checkpoint().persist()
    try:
        return lloyd(points, k).select("customer_id", "cluster").checkpoint()
    finally:
        points.unpersist()


# --- Booking-time features ---------------------------------------------------------


def booking_features(shipments: DataFrame, warehouses: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipments with booking-time attributes joined from the site and customer dimensions."""
    w = warehouses.select("warehouse_id", F.col("region").alias("warehouse_region"))
    c = customers.select("customer_id", "customer_segment", F.col("region").alias("customer_region"))
    d = F.col("shipment_date")
    return (
        shipments.join(w, "warehouse_id", "left")
        .join(c, "customer_id", "left")
        .withColumns({
            "ship_month": F.month(d).cast("string"),
            "ship_weekday": F.dayofweek(d).cast("string"),
            "site": F.col("warehouse_id").cast("string"),
            "segment": F.coalesce(F.col("customer_segment"), F.lit("?")),
            "cregion": F.coalesce(F.col("customer_region"), F.lit("?")),
            "planned": F.col("planned_transit_days").cast("double"),
            "log_value": F.log1p(F.greatest(F.col("shipment_value_inr").cast("double"), F.lit(0.0))),
        })
    )


CATEGORICAL = ("site", "ship_month", "ship_weekday", "segment", "cregion")


def _feature_pipeline() -> list:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["planned_f", "planned_sq", "log_value_f"],
        outputCol="features",
    )
    return [indexer, encoder, assembler]


def _numeric_inputs(df: DataFrame, planned_mean: Column, value_mean: Column) -> DataFrame:
    """Numeric features with missing values replaced by the training means."""
    planned = F.coalesce(F.col("planned"), planned_mean)
    return df.withColumns({
        "planned_f": planned,
        "planned_sq": planned * planned,
        "log_value_f": F.coalesce(F.col("log_value"), value_mean),
    })


EXAMPLE_COLUMNS = ("shipment_id", "shipment_date", "label", *CATEGORICAL, "planned", "log_value")


def _prepared(examples: DataFrame, split_date: str) -> tuple[DataFrame, DataFrame]:
    """Training rows (before ``split_date``) and rows to score, with numeric features.

    The joined examples are checkpointed once to the shared folder, so the
    several passes of fitting (indexing, then each optimiser iteration) read
    files instead of re-running the joins, and a lost executor re-reads
    rather than recomputes. Missing numbers take the training means (one
    aggregate; two numbers reach the driver).
    """
    ensure_checkpoint_dir(examples.sparkSession)
    rows = examples.select(*EXAMPLE_COLUMNS).checkpoint()
    cut = F.lit(split_date).cast("date")
    train, score = rows.filter(F.col("shipment_date") < cut), rows.filter(F.col("shipment_date") >= cut)
    means = train.agg(F.avg("planned").alias("p"), F.avg("log_value").alias("v")).first()
    return _numeric_inputs(train, F.lit(means["p"]), F.lit(means["v"])), _numeric_inputs(
        score, F.lit(means["p"]), F.lit(means["v"]))


def delay_risk_model(shipments: DataFrame, warehouses: DataFrame, customers: DataFrame,
                     split_date: str = SPLIT_DATE) -> DataFrame:
    """Probability that a finished shipment is Delayed, learned on rows before ``split_date``
    and scored on every finished row from ``split_date`` on."""
    examples = booking_features(
        shipments.filter(F.col("delivery_status").isin(*FINISHED) & F.col("shipment_date").isNotNull()),
        warehouses, customers,
    ).withColumn("label", (F.col("delivery_status") == "Delayed").cast("double"))
    train, score = _prepared(examples, split_date)
    model = Pipeline(stages=[
        *_feature_pipeline(),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=15),
    ]).fit(train)
    return model.transform(score).select(
        "shipment_id", vector_to_array("probability")[1].alias("delay_probability")
    )


def transit_time_model(shipments: DataFrame, warehouses: DataFrame, customers: DataFrame,
                       split_date: str = SPLIT_DATE) -> DataFrame:
    """Predicted actual transit days of finished shipments from ``split_date`` on,
    learned on earlier finished shipments (Huber loss, robust to long delays)."""
    examples = booking_features(
        shipments.filter(
            F.col("delivery_status").isin(*FINISHED)
            & F.col("actual_transit_days").isNotNull()
            & F.col("shipment_date").isNotNull()
        ),
        warehouses, customers,
    ).withColumn("label", F.col("actual_transit_days").cast("double"))
    train, score = _prepared(examples, split_date)
    model = Pipeline(stages=[
        *_feature_pipeline(),
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", regParam=0.0, maxIter=25),
    ]).fit(train)
    return model.transform(score).select("shipment_id", F.col("prediction").alias("predicted_days"))


# --- Revenue forecast ---------------------------------------------------------------


def monthly_revenue(shipments: DataFrame) -> DataFrame:
    """Billed revenue per calendar month: month index and yyyy-MM label."""
    s = F.col("delivery_status")
    return (
        shipments.filter(s.isNotNull() & (s != "Cancelled") & F.col("shipment_date").isNotNull())
        .groupBy(month_index(F.col("shipment_date")).alias("m"),
                 month_period(F.col("shipment_date")).alias("month"))
        .agg(F.sum("freight_revenue_inr").alias("revenue"))
    )


def revenue_forecast(shipments: DataFrame, split_date: str = SPLIT_DATE, horizon: int = 3) -> DataFrame:
    """Seasonal forecast of monthly revenue for the ``horizon`` months from ``split_date``.

    Each month is forecast as the same month a year earlier times the growth
    of the last twelve known months over the twelve before them. Only rows
    dated before ``split_date`` are used. One pass over the fact gives the
    monthly series, and one row of sums over that series the forecast.
    """
    cut = dt.date.fromisoformat(split_date)
    first_target = cut.year * 12 + cut.month - 1
    known = monthly_revenue(shipments.filter(F.col("shipment_date") < F.lit(cut)))

    def revenue(first: int, months: int) -> Column:
        return F.sum(F.when(F.col("m").between(first, first + months - 1), F.col("revenue")))

    targets = range(first_target, first_target + horizon)
    sums = known.agg(
        F.try_divide(revenue(first_target - 12, 12), revenue(first_target - 24, 12)).cast("double").alias("growth"),
        *(revenue(m - 12, 1).cast("double").alias(f"year_before_{m}") for m in targets),
    )
    return sums.select(F.inline(F.array(*(
        F.struct(
            F.lit(f"{m // 12:04d}-{m % 12 + 1:02d}").alias("month"),
            (F.col(f"year_before_{m}") * F.coalesce("growth", F.lit(1.0))).alias("forecast_revenue"),
        )
        for m in targets
    )))).orderBy("month")
