"""KPI reports over the shipment detail view and the flat extract.

Every report is a plain DataFrame function: filter, group, aggregate, then
(where a report needs it) a window over the already-aggregated rows. Groups
are few (sites, regions, segments, months) or, for customers, aggregated
with map-side partial aggregation before the shuffle, so a customer holding
a large share of all shipments never lands whole in one task.

Conventions shared by all reports:

* "not cancelled" means ``delivery_status`` is not NULL and not exactly
  ``Cancelled`` unless a report says otherwise; names, regions and statuses
  are compared exactly, as stored.
* Percentages are ``x * 100 / y`` on exact DECIMALs, rounded half away from
  zero to one decimal and returned as DOUBLE; a zero denominator gives NULL.
* Money sums are DECIMAL(22,2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import epoch_day, month_index, month_period
from freightlens.functions.numeric import as_exact, exact_mean, percent, rounded, summed_money

CANCELLED = "Cancelled"


def not_cancelled(status: Column | None = None) -> Column:
    """Status known and not exactly Cancelled."""
    s = F.col("delivery_status") if status is None else status
    return s.isNotNull() & (s != CANCELLED)


def flag_pct() -> Column:
    """Sum of the non-NULL flags * 100 / their count, one decimal (an aggregate)."""
    flag = F.col("on_time_flag")
    return percent(as_exact(F.sum(flag)), as_exact(F.count(flag)))


def _status_counts() -> list[Column]:
    s = F.col("delivery_status")
    return [
        F.count_if(s == "Delivered").alias("delivered"),
        F.count_if(s == "Delayed").alias("delayed"),
        F.count_if(s == "In Transit").alias("in_transit"),
        F.count_if(s == "Cancelled").alias("cancelled"),
        F.count_if(s == "Returned").alias("returned"),
        F.count(F.lit(1)).alias("total"),
    ]


# --- The scheduled report set -------------------------------------------------


def on_time_counts(detail: DataFrame) -> DataFrame:
    """Flagged and on-time shipments per warehouse name."""
    return (
        detail.filter(F.col("on_time_flag").isNotNull())
        .groupBy("warehouse_name")
        .agg(
            F.count(F.lit(1)).alias("terminal_shipments"),
            F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        )
    )


def on_time_shares(counts: DataFrame) -> DataFrame:
    """``on_time_counts`` with the on-time share, highest first."""
    return counts.withColumn(
        "on_time_pct", percent(as_exact(F.col("on_time_shipments")), as_exact(F.col("terminal_shipments")))
    ).orderBy(F.desc("on_time_pct"), F.asc("warehouse_name"))


def on_time_by_warehouse(detail: DataFrame) -> DataFrame:
    """On-time share of flagged shipments per warehouse name, highest first.

    Cancelled shipments carry flag 0 and count as late; In Transit (NULL flag)
    is left out. Sites sharing a name merge.
    """
    return on_time_shares(on_time_counts(detail))


def _month_over_month(monthly: DataFrame, partition: list[str]) -> DataFrame:
    """Adds revenue change and growth against the previous present month."""
    w = Window.partitionBy(*partition).orderBy("ship_year", "ship_month_num")
    prev = F.lag("total_revenue").over(w)
    return monthly.select(
        *partition,
        "ship_year", "ship_month_num", "ship_month_name", "total_revenue", "total_profit",
        percent(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
        (F.col("total_revenue") - prev).alias("mom_revenue_change"),
        percent(F.col("total_revenue") - prev, prev).alias("mom_growth_pct"),
    )


def _monthly_totals(detail: DataFrame, keys: list[str]) -> DataFrame:
    return (
        detail.filter(not_cancelled())
        .groupBy(*keys, "ship_year", "ship_month_num")
        .agg(
            F.min("ship_month_name").alias("ship_month_name"),
            summed_money(F.col("freight_revenue_inr")).alias("total_revenue"),
            summed_money(F.col("profit_inr")).alias("total_profit"),
        )
    )


def totals_by_month(detail: DataFrame) -> DataFrame:
    """Non-cancelled revenue and profit per ship_year and ship_month_num."""
    return _monthly_totals(detail, [])


def monthly_financials(detail: DataFrame) -> DataFrame:
    """Non-cancelled revenue, profit and margin per month, with change and growth.

    Months without rows are skipped, not filled: the previous row may be
    several months back. The window is unpartitioned but runs over one row
    per month.
    """
    return (
        _month_over_month(_monthly_totals(detail, []), [])
        .orderBy("ship_year", "ship_month_num")
        .select(
            "ship_month_name", "total_revenue", "total_profit", "profit_margin_pct",
            "mom_revenue_change", "mom_growth_pct",
        )
    )


def monthly_financials_by_warehouse(detail: DataFrame) -> DataFrame:
    """monthly_financials per warehouse name, growth against the same warehouse."""
    return (
        _month_over_month(_monthly_totals(detail, ["warehouse_name"]), ["warehouse_name"])
        .orderBy("warehouse_name", "ship_year", "ship_month_num")
        .select(
            "warehouse_name", "ship_month_name", "total_revenue", "total_profit",
            "profit_margin_pct", "mom_revenue_change", "mom_growth_pct",
        )
    )


def status_by_region(detail: DataFrame) -> DataFrame:
    """Status counts as columns per warehouse region, zero rather than NULL."""
    return detail.groupBy("warehouse_region").agg(*_status_counts()).orderBy("warehouse_region")


def status_by_month(detail: DataFrame) -> DataFrame:
    """Status counts as columns per ship month (yyyy-MM)."""
    return (
        detail.groupBy(month_period(F.col("shipment_date")).alias("month"))
        .agg(*_status_counts())
        .orderBy("month")
    )


def _profitability(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.filter(not_cancelled())
        .groupBy(*keys)
        .agg(
            summed_money(F.col("freight_revenue_inr")).alias("total_revenue"),
            summed_money(F.col("profit_inr")).alias("total_profit"),
        )
        .withColumn("profit_margin_pct", percent(F.col("total_profit"), F.col("total_revenue")))
    )


def segment_profitability(detail: DataFrame) -> DataFrame:
    """Non-cancelled revenue, profit and blended margin per segment, most profit first."""
    return _profitability(detail, ["customer_segment"]).orderBy(
        F.desc("total_profit"), F.asc("customer_segment")
    )


def top_customers(detail: DataFrame, n: int = 10) -> DataFrame:
    """(name, segment) groups ranked by non-cancelled profit; ranks <= n, ties kept.

    The filter on a rank bound lets Spark cut each partition to its top
    ranks before the single-partition window (WindowGroupLimit).
    """
    g = (
        detail.filter(not_cancelled())
        .groupBy("customer_name", "customer_segment")
        .agg(summed_money(F.col("profit_inr")).alias("total_profit"))
    )
    rnk = F.rank().over(Window.orderBy(F.desc("total_profit")))
    return g.withColumn("rnk", rnk.cast("int")).filter(F.col("rnk") <= F.lit(n))


def top_customers_by_segment(detail: DataFrame, n: int = 3) -> DataFrame:
    """Per segment, (segment, name) groups ranked by non-cancelled profit; ranks <= n."""
    g = (
        detail.filter(not_cancelled())
        .groupBy("customer_segment", "customer_name")
        .agg(summed_money(F.col("profit_inr")).alias("total_profit"))
    )
    rnk = F.rank().over(Window.partitionBy("customer_segment").orderBy(F.desc("total_profit")))
    return g.withColumn("rnk", rnk.cast("int")).filter(F.col("rnk") <= F.lit(n))


def _transit_means(status: Column) -> list[Column]:
    finished = status.isin("Delivered", "Delayed")
    planned = exact_mean(F.when(finished, F.col("planned_transit_days")))
    actual = exact_mean(F.when(finished, F.col("actual_transit_days")))
    return [planned.alias("mean_planned"), actual.alias("mean_actual")]


def transit_delay_by_warehouse(detail: DataFrame) -> DataFrame:
    """Mean planned and actual transit days and their gap for Delivered and Delayed.

    The gap is taken between the unrounded means, then each is rounded to two
    decimals.
    """
    g = (
        detail.filter(F.col("delivery_status").isin("Delivered", "Delayed"))
        .groupBy("warehouse_name")
        .agg(*_transit_means(F.col("delivery_status")))
    )
    return g.select(
        "warehouse_name",
        rounded(F.col("mean_planned"), 2).alias("avg_planned_days"),
        rounded(F.col("mean_actual"), 2).alias("avg_actual_days"),
        rounded(F.col("mean_actual") - F.col("mean_planned"), 2).alias("avg_delay_days"),
    ).orderBy(F.desc("avg_delay_days"), F.asc("warehouse_name"))


def period_summary(detail: DataFrame, start: str | dt.date = "2026-01-01",
                   end: str | dt.date = "2026-03-31") -> DataFrame:
    """Per warehouse totals over an inclusive ship-date range, all statuses.

    One row per warehouse for the whole range (not per month). The range is a
    plain predicate on the date column, so it reaches the Parquet scan and,
    on a month-partitioned fact, prunes folders.
    """
    d = F.col("shipment_date")
    rows = detail.filter((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))
    g = rows.groupBy("warehouse_name").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        summed_money(F.col("freight_revenue_inr")).alias("total_revenue"),
        summed_money(F.col("profit_inr")).alias("total_profit"),
        flag_pct().alias("on_time_pct"),
    )
    return g.select(
        "warehouse_name", "total_shipments", "total_revenue", "total_profit",
        percent(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
        "on_time_pct",
    ).orderBy(F.desc("total_revenue"), F.asc("warehouse_name"))


def status_summary(detail: DataFrame, warehouse: str | None = None,
                   region: str | None = None) -> DataFrame:
    """Count and revenue per (warehouse, region, status), optionally filtered.

    A filter is added only for an argument that is given; both given must
    both hold.
    """
    rows = detail
    if warehouse is not None:
        rows = rows.filter(F.col("warehouse_name") == F.lit(warehouse))
    if region is not None:
        rows = rows.filter(F.col("warehouse_region") == F.lit(region))
    return (
        rows.groupBy("warehouse_name", "warehouse_region", "delivery_status")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            summed_money(F.col("freight_revenue_inr")).alias("total_revenue"),
        )
        .orderBy("warehouse_name", "delivery_status", "warehouse_region")
    )


def latest_ship_date(shipments: DataFrame) -> Column:
    """The latest non-NULL ship date as a scalar subquery (evaluated once, no collect)."""
    return shipments.select(F.max("shipment_date")).scalar()


def inactive_customers(customers: DataFrame, shipments: DataFrame, days: int = 30) -> DataFrame:
    """Customers with no shipment dated on or after (latest ship date - days).

    Any status counts as activity. Never-shipped customers are returned; if no
    shipment has a date, every customer is. Recent customer ids are made
    distinct before the anti-join, which collapses a hot customer map-side.
    """
    cutoff = F.date_sub(latest_ship_date(shipments), days)
    recent = (
        shipments.filter(F.col("shipment_date") >= cutoff)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )
    return customers.join(recent, "customer_id", "left_anti").select("customer_name", "customer_segment")


def customer_activity(customers: DataFrame, shipments: DataFrame, days: int = 30) -> DataFrame:
    """Per customer: shipments, first and last ship date, days since last, active flag.

    Consistent with ``inactive_customers``: a customer is active when its last
    ship date is on or after (latest ship date over all shipments - days).
    """
    per_customer = (
        shipments.filter(F.col("customer_id").isNotNull() & F.col("shipment_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.min("shipment_date").alias("first_ship_date"),
            F.max("shipment_date").alias("last_ship_date"),
        )
    )
    anchor = latest_ship_date(shipments)
    last = F.col("last_ship_date")
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("shipments"), F.lit(0).cast("bigint")).alias("shipments"),
            "first_ship_date",
            "last_ship_date",
            F.datediff(anchor, last).cast("int").alias("days_since_last"),
            F.coalesce(last >= F.date_sub(anchor, days), F.lit(False)).alias("active_30d"),
        )
    )


# --- Further operational reports ------------------------------------------------


def on_time_by_warehouse_month(detail: DataFrame) -> DataFrame:
    """On-time share of flagged shipments per warehouse name and ship month."""
    g = (
        detail.filter(F.col("on_time_flag").isNotNull())
        .groupBy("warehouse_name", month_period(F.col("shipment_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("terminal_shipments"),
            F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        )
    )
    return g.withColumn(
        "on_time_pct", percent(as_exact(F.col("on_time_shipments")), as_exact(F.col("terminal_shipments")))
    ).orderBy("warehouse_name", "month")


def quarterly_summary(detail: DataFrame) -> DataFrame:
    """Shipments, revenue, profit, margin and on-time rate per quarter and region."""
    g = detail.groupBy("ship_year", "ship_quarter", "warehouse_region").agg(
        F.count(F.lit(1)).alias("shipments"),
        summed_money(F.col("freight_revenue_inr")).alias("total_revenue"),
        summed_money(F.col("profit_inr")).alias("total_profit"),
        flag_pct().alias("on_time_pct"),
    )
    return g.select(
        "ship_year", "ship_quarter", "warehouse_region", "shipments", "total_revenue", "total_profit",
        percent(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
        "on_time_pct",
    ).orderBy("ship_year", "ship_quarter", "warehouse_region")


def _billed_sums() -> list[Column]:
    billed = not_cancelled()
    zero = F.lit(0).cast("decimal(22,2)")
    return [
        F.coalesce(summed_money(F.when(billed, F.col("freight_revenue_inr"))), zero).alias("total_revenue"),
        F.coalesce(summed_money(F.when(billed, F.col("profit_inr"))), zero).alias("total_profit"),
    ]


def customer_profitability(extract: DataFrame) -> DataFrame:
    """Per customer id: shipments, non-cancelled revenue and profit, margin, on-time rate.

    Keyed by id so namesakes stay apart. Name and segment are functionally
    dependent on the id and ride along as grouping keys.
    """
    g = extract.groupBy("customer_id", "customer_name", "customer_segment").agg(
        F.count(F.lit(1)).alias("shipments"),
        *_billed_sums(),
        flag_pct().alias("on_time_pct"),
    )
    return g.select(
        "customer_id", "customer_name", "customer_segment", "shipments", "total_revenue", "total_profit",
        percent(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
        "on_time_pct",
    )


def warehouse_scorecard(extract: DataFrame) -> DataFrame:
    """One row per warehouse site: volume, on-time rate, transit delay, money, margin."""
    g = extract.groupBy("warehouse_id", "warehouse_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        flag_pct().alias("on_time_pct"),
        *_transit_means(F.col("delivery_status")),
        *_billed_sums(),
    )
    return g.select(
        "warehouse_id", "warehouse_name", "shipments", "on_time_pct",
        rounded(F.col("mean_actual") - F.col("mean_planned"), 2).alias("avg_delay_days"),
        "total_revenue", "total_profit",
        percent(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
    ).orderBy("warehouse_id")


def segment_region_matrix(extract: DataFrame) -> DataFrame:
    """Shipments, non-cancelled revenue and profit, and margin per (segment, region)."""
    g = extract.groupBy("customer_segment", "customer_region").agg(
        F.count(F.lit(1)).alias("shipments"),
        *_billed_sums(),
    )
    return g.withColumn(
        "profit_margin_pct", percent(F.col("total_profit"), F.col("total_revenue"))
    ).orderBy("customer_segment", "customer_region")


def loss_making_shipments(detail: DataFrame) -> DataFrame:
    """Count and total loss of rows with negative profit per warehouse and status."""
    return (
        detail.filter(F.col("profit_inr") < 0)
        .groupBy("warehouse_name", "delivery_status")
        .agg(
            F.count(F.lit(1)).alias("loss_rows"),
            summed_money(F.col("profit_inr")).alias("total_loss"),
        )
        .orderBy("warehouse_name", "delivery_status")
    )


def rolling_revenue_by_warehouse(shipments: DataFrame, days: int = 30) -> DataFrame:
    """Daily revenue per warehouse and its trailing ``days``-day total.

    Rows are first reduced to one per (warehouse, day), so the RANGE window
    per warehouse sees at most one row per calendar day however hot the site.
    """
    daily = (
        shipments.filter(F.col("shipment_date").isNotNull())
        .groupBy("warehouse_id", F.col("shipment_date").alias("ship_date"))
        .agg(summed_money(F.col("freight_revenue_inr")).alias("revenue_day"))
    )
    w = (
        Window.partitionBy("warehouse_id")
        .orderBy(epoch_day(F.col("ship_date")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "warehouse_id", "ship_date", "revenue_day",
        F.sum("revenue_day").over(w).cast("decimal(22,2)").alias("revenue_30d"),
    )


def customer_cohorts(shipments: DataFrame) -> DataFrame:
    """Monthly retention by first-shipment cohort.

    Shipments are reduced to distinct (customer, month) pairs with partial
    aggregation first, so a hot customer contributes one row per month;
    its cohort comes from the minimum of those months.
    """
    active = (
        shipments.filter(F.col("customer_id").isNotNull() & F.col("shipment_date").isNotNull())
        .select("customer_id", month_index(F.col("shipment_date")).alias("m"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_m", F.min("m").over(w))
    sizes = (
        with_cohort.filter(F.col("m") == F.col("cohort_m"))
        .groupBy("cohort_m")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    counts = with_cohort.groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    label = F.format_string(
        "%04d-%02d", F.floor(F.col("cohort_m") / 12).cast("int"), (F.col("cohort_m") % 12 + 1).cast("int")
    )
    return (
        counts.join(sizes, "cohort_m")
        .select(
            label.alias("cohort_month"),
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
        )
        .orderBy("cohort_month", "months_since")
    )


def in_transit_by_ship_date(shipments: DataFrame) -> DataFrame:
    """Rows exactly In Transit per site and ship date."""
    return (
        shipments.filter(F.col("delivery_status") == "In Transit")
        .groupBy("warehouse_id", "shipment_date")
        .agg(F.count(F.lit(1)).alias("in_transit"))
    )


def backlog_by_site(by_ship_date: DataFrame) -> DataFrame:
    """Per site: shipments in transit and their oldest ship date."""
    return (
        by_ship_date.groupBy("warehouse_id")
        .agg(F.sum("in_transit").alias("in_transit"), F.min("shipment_date").alias("oldest_ship_date"))
        .orderBy("warehouse_id")
    )


def in_transit_by_day(shipments: DataFrame) -> DataFrame:
    """Shipments and goods value on the road per site and day, up to the latest ship date.

    Finished shipments are on the road until the day before delivery, those In
    Transit until the end. Each shipment counts up on its first day and down
    after its last; running totals over these few days per site then give every
    day, so no shipment is repeated per day.
    """
    s, end = F.col("delivery_status"), F.date_add(latest_ship_date(shipments), 1)
    gone = F.when(s == "In Transit", end).when(s.isin("Delivered", "Delayed", "Returned") & F.col("delivery_date").isNotNull(),
                                               F.least("delivery_date", end))
    value = F.col("shipment_value_inr")
    moves = F.array(*[
        F.struct(day.alias("day"), F.lit(n).alias("n"), (value * n).alias("value"), F.when(value.isNotNull(), n).alias("valued"))
        for day, n in ((F.col("shipment_date"), 1), (F.col("gone"), -1))
    ])
    daily = (
        shipments.withColumn("gone", gone)
        .filter(F.col("gone") > F.col("shipment_date"))
        .select("warehouse_id", F.explode(moves).alias("m"))
        .groupBy("warehouse_id", "m.day")
        .agg(*[F.sum(f"m.{c}").alias(c) for c in ("n", "value", "valued")])
    )
    site = Window.partitionBy("warehouse_id").orderBy("day")
    totals = daily.select(
        "warehouse_id", "day", F.lead("day").over(site).alias("next_day"),
        *[F.sum(c).over(site).alias(c) for c in ("n", "value", "valued")],
    )
    return totals.filter(F.col("n") > 0).select(
        "warehouse_id",
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"),
        F.col("n").alias("in_transit"),
        F.when(F.col("valued") > 0, F.col("value")).cast("decimal(22,2)").alias("value_in_transit_inr"),
    )


def delay_share_by_warehouse_month(detail: DataFrame) -> DataFrame:
    """Share of finished shipments (Delivered or Delayed) that were Delayed, per
    warehouse name and ship month: spots sites whose delays are rising."""
    s = F.col("delivery_status")
    g = (
        detail.filter(s.isin("Delivered", "Delayed"))
        .groupBy("warehouse_name", month_period(F.col("shipment_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("finished"), F.count_if(s == "Delayed").alias("delayed"))
    )
    return g.withColumn(
        "delay_share_pct", percent(as_exact(F.col("delayed")), as_exact(F.col("finished")))
    ).orderBy("warehouse_name", "month")


def customer_revenue_concentration(shipments: DataFrame, shares: tuple[float, ...] = (0.01, 0.05, 0.20)) -> DataFrame:
    """Per ship quarter: customers billed, billed revenue, and the percentage of that
    revenue held by the top 1, 5 and 20 percent of customers (ceil of the fraction,
    ranked by revenue, then customer id).

    Exact ranks without gathering a quarter in one task: customer revenue per
    quarter is a partial aggregate; each quarter is then cut into bands of
    similar revenue. A row's rank is its position inside its band plus the row
    count of the quarter's bands of higher revenue.
    """
    s = F.col("delivery_status")
    billed = shipments.filter(
        s.isNotNull() & (s != CANCELLED) & F.col("customer_id").isNotNull() & F.col("shipment_date").isNotNull()
    )
    quarter = F.format_string("%04d-Q%d", F.year("shipment_date"), F.quarter("shipment_date"))
    per = billed.groupBy(quarter.alias("quarter"), "customer_id").agg(
        summed_money(F.col("freight_revenue_inr")).alias("revenue")
    )
    # Sixteen bands for each doubling; a smaller band number means more revenue. NULL revenue comes last.
    size = F.floor(F.log2(F.abs(F.col("revenue")).cast("double") + 1) * 16)
    ranged = per.withColumn("part", F.coalesce(-F.signum(F.col("revenue").cast("double")) * size, F.lit(1e9)))
    runs = ranged.groupBy("quarter", "part").agg(F.count(F.lit(1)).alias("run_rows"))
    before = Window.partitionBy("quarter").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "quarter", "part",
        F.coalesce(F.sum("run_rows").over(before), F.lit(0)).alias("offset"),
        F.sum("run_rows").over(Window.partitionBy("quarter")).alias("customers"),
    )
    within = Window.partitionBy("part", "quarter").orderBy(F.desc("revenue"), "customer_id")
    ranked = (
        ranged.withColumn("pos", F.row_number().over(within))
        .join(offsets, ["quarter", "part"])
        .withColumn("rank", F.col("offset") + F.col("pos"))
    )
    tops = [
        summed_money(F.when(F.col("rank") <= F.ceil(F.col("customers") * F.lit(share)), F.col("revenue")))
        .alias(f"top_{i}")
        for i, share in enumerate(shares)
    ]
    g = ranked.groupBy("quarter").agg(
        F.first("customers").alias("customers"),
        summed_money(F.col("revenue")).alias("total_revenue"),
        *tops,
    )
    names = [f"top{round(share * 100)}_share_pct" for share in shares]
    return g.select(
        "quarter", "customers", "total_revenue",
        *[percent(F.col(f"top_{i}"), F.col("total_revenue")).alias(n) for i, n in enumerate(names)],
    ).orderBy("quarter")


def site_delay_alerts(detail: DataFrame, threshold_points: float = 5.0, trailing_months: int = 3) -> DataFrame:
    """Site-months whose delay share rose more than ``threshold_points`` percentage points
    above the pooled delay share of the site's previous ``trailing_months`` present months.

    Works on the monthly per-site counts (one row per site and month), so the
    trailing window never sees more than a few dozen rows per site.
    """
    monthly = (
        detail.filter(F.col("delivery_status").isin("Delivered", "Delayed"))
        .groupBy("warehouse_name", month_period(F.col("shipment_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("finished"),
             F.count_if(F.col("delivery_status") == "Delayed").alias("delayed"))
    )
    w = Window.partitionBy("warehouse_name").orderBy("month").rowsBetween(-trailing_months, -1)
    prev_delayed, prev_finished = F.sum("delayed").over(w), F.sum("finished").over(w)
    share = F.try_divide(as_exact(F.col("delayed")) * 100, as_exact(F.col("finished")))
    trailing = F.try_divide(as_exact(prev_delayed) * 100, as_exact(prev_finished))
    scored = monthly.select(
        "warehouse_name", "month", share.alias("share"), trailing.alias("trailing"),
        F.count(F.lit(1)).over(w).alias("history"),
    )
    rise = F.col("share") - F.col("trailing")
    return (
        scored.filter((F.col("history") == trailing_months) & (rise > F.lit(threshold_points)))
        .select(
            "warehouse_name", "month",
            rounded(F.col("share"), 1).alias("delay_share_pct"),
            rounded(F.col("trailing"), 1).alias("trailing_share_pct"),
            rounded(rise, 1).alias("rise_points"),
        )
        .orderBy("warehouse_name", "month")
    )


def customer_delay_exposure(extract: DataFrame) -> DataFrame:
    """Per customer id and ship quarter: billed revenue, the part billed on Delayed
    shipments, and that part's percentage, to prioritise account follow-up.

    Keyed by id (namesakes stay apart); a partially aggregated group-by, so a
    customer holding a large share of shipments collapses map-side.
    """
    billed = extract.filter(not_cancelled() & F.col("shipment_date").isNotNull())
    quarter = F.format_string("%04d-Q%d", F.year("shipment_date"), F.quarter("shipment_date"))
    g = billed.groupBy("customer_id", "customer_name", quarter.alias("quarter")).agg(
        summed_money(F.col("freight_revenue_inr")).alias("billed_revenue"),
        F.coalesce(
            summed_money(F.when(F.col("delivery_status") == "Delayed", F.col("freight_revenue_inr"))),
            F.lit(0).cast("decimal(22,2)"),
        ).alias("delayed_revenue"),
    )
    return g.withColumn(
        "delayed_share_pct", percent(F.col("delayed_revenue"), F.col("billed_revenue"))
    ).orderBy("customer_id", "quarter")
