"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Every job reads whole tables and returns a DataFrame;
jobs whose purpose is to write (extracts, fact tables, reports) also write
their outputs under a fresh run folder inside the shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import backlog, carrier_load, changes, derive, inactivity, models, repair, review, sketches, validate
from freightlens.plans import all_feeds, batch, dashboard, detail, published, reports
from freightlens.session import ensure_checkpoint_dir, run_dir
from freightlens.sources import carrier_csv, files
from freightlens.sources.tables import Star, read_star, read_table


def _star(spark: SparkSession, folder: str) -> Star:
    return read_star(spark, folder)


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail.shipment_detail(_star(spark, folder))


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return detail.flat_extract(_star(spark, folder))


# --- Detail view and the scheduled report set ---------------------------------

def shipment_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _detail(spark, folder)


def on_time_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.on_time_by_warehouse(_detail(spark, folder))


def monthly_financials(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_financials(_detail(spark, folder))


def status_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_by_region(_detail(spark, folder))


def segment_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_profitability(_detail(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_detail(spark, folder), n=10)


def transit_delay_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transit_delay_by_warehouse(_detail(spark, folder))


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_summary(_detail(spark, folder), "2026-01-01", "2026-03-31")


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_summary(_detail(spark, folder))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return reports.inactive_customers(star.customers, star.shipments, days=30)


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return reports.customer_activity(star.customers, star.shipments, days=30)


# --- Further operational reports ------------------------------------------------

def monthly_financials_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_financials_by_warehouse(_detail(spark, folder))


def top_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_segment(_detail(spark, folder), n=3)


def on_time_by_warehouse_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.on_time_by_warehouse_month(_detail(spark, folder))


def quarterly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_summary(_detail(spark, folder))


def status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_by_month(_detail(spark, folder))


def customer_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_profitability(_extract(spark, folder))


def warehouse_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.warehouse_scorecard(_extract(spark, folder))


def segment_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_region_matrix(_extract(spark, folder))


def loss_making_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loss_making_shipments(_detail(spark, folder))


def rolling_revenue_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_revenue_by_warehouse(read_table(spark, folder, "shipments"))


def in_transit_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.in_transit_by_day(read_table(spark, folder, "shipments"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(read_table(spark, folder, "shipments"))


# --- Dashboard datasets -----------------------------------------------------------

def kpi_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_tiles(_extract(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_trend(_extract(spark, folder))


def month_of_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.month_of_year_trend(_extract(spark, folder))


def on_time_rate_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.on_time_rate_by_warehouse(_extract(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.status_distribution(_extract(spark, folder))


def segment_margin(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.segment_margin(_extract(spark, folder))


def volume_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.volume_by_region(_extract(spark, folder))


def measures_by(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.measures_by(_extract(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.load_summary(read_table(spark, folder, "shipments"))


# --- Fact derivation from bookings ---------------------------------------------

def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bookings")


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    return derive.classify_status(_bookings(spark, folder)).select("booking_id", "delivery_status")


def derive_transit_days(spark: SparkSession, folder: str) -> DataFrame:
    df = derive.derive_transit_days(derive.classify_status(_bookings(spark, folder)))
    return df.select("booking_id", "delivery_status", "planned_transit_days", "actual_transit_days")


def derive_on_time_flag(spark: SparkSession, folder: str) -> DataFrame:
    df = derive.derive_on_time_flag(derive.classify_status(_bookings(spark, folder)))
    return df.select("booking_id", "delivery_status", "on_time_flag")


def derive_delivery_date(spark: SparkSession, folder: str) -> DataFrame:
    df = derive.derive_transit_days(derive.classify_status(_bookings(spark, folder)))
    return derive.derive_delivery_date(df).select("booking_id", "delivery_status", "delivery_date")


def price_freight(spark: SparkSession, folder: str) -> DataFrame:
    return derive.price_freight(_bookings(spark, folder)).select("booking_id", "freight_revenue_inr")


def derive_cost(spark: SparkSession, folder: str) -> DataFrame:
    df = derive.price_freight(derive.classify_status(_bookings(spark, folder)))
    return derive.derive_cost(df).select("booking_id", "delivery_status", "operational_cost_inr")


def zero_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    df = derive.derive_cost(derive.price_freight(derive.classify_status(_bookings(spark, folder))))
    return derive.zero_cancelled(df).select(
        "booking_id", "delivery_status", "shipment_value_inr", "freight_revenue_inr", "operational_cost_inr"
    )


def derive_profit(spark: SparkSession, folder: str) -> DataFrame:
    return derive.derive_all(_bookings(spark, folder)).select("booking_id", "profit_inr", "profit_margin_pct")


def build_fact_from_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Derives the fact from bookings, writes it as a table and returns the table."""
    out = f"{run_dir(spark, 'build_fact_from_bookings')}/shipments"
    derive.write_fact(derive.fact_from_bookings(_bookings(spark, folder)), out)
    return spark.read.parquet(out)


def build_fact_from_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the validated fact of all feeds, its quarantine and its extract; returns the accepted rows."""
    return all_feeds.build_fact(
        spark, _star(spark, folder), _bookings(spark, folder), _lines(spark, folder), _changes(spark, folder),
        run_dir(spark, "build_fact_from_all_feeds"),
    )


# --- Carrier files and data quality --------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipment_csv_rows")


def parse_shipment_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every carrier line, accepted or quarantined with its failing fields; returns the accepted rows."""
    out = f"{run_dir(spark, 'parse_shipment_csv')}/lines"
    carrier_csv.write_parsed(_lines(spark, folder), out)
    return carrier_csv.read_accepted(spark, out)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_primary_keys(_star(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_not_null(_star(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return validate.check_types(_lines(spark, folder), star.warehouses, star.customers)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_foreign_keys(_star(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return validate.check_domains(star.customers, star.shipments)


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_ranges(read_table(spark, folder, "shipments"))


def check_delivery_date_rule(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_delivery_date_rule(read_table(spark, folder, "shipments"))


def star_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the combined quality report as a table and returns it."""
    out = f"{run_dir(spark, 'star_quality_report')}/report"
    validate.star_quality_report(_star(spark, folder), _lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validated_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes accepted and rejected rows of each star table; returns accepted shipments."""
    accepted = validate.validated_load(spark, _star(spark, folder), run_dir(spark, "validated_star_load"))
    return accepted.shipments


def load_carrier_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the carrier lines into a new fact table and quarantines the rest; returns the receipt per file."""
    return carrier_load.load(spark, _lines(spark, folder), _star(spark, folder), run_dir(spark, "load_carrier_files"))


def load_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the calendar of the fact's ship dates as CSV; returns it loaded back as a typed table."""
    written = files.export_star_csv(
        {"date_dim": derive.calendar_of(read_table(spark, folder, "shipments"))}, run_dir(spark, "load_calendar")
    )
    return files.read_table_csv(spark, written["date_dim"], "date_dim")


# --- Change feed -------------------------------------------------------------------

def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipment_changes")


def apply_shipment_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merges the change feed into the versioned fact at ``root`` and returns the new version.

    Runs that name the same ``root`` continue from its latest version; without
    one, the fact starts from the folder's snapshot in a new place."""
    root = root or f"{run_dir(spark, 'apply_shipment_changes')}/shipments"
    version = changes.apply_to_latest(spark, root, read_table(spark, folder, "shipments"), _changes(spark, folder))
    return changes.visible(changes.read_version(spark, root, version))


def refresh_monthly_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the monthly figures, refreshes the months that the change feed restates; returns the restatement."""
    out, star = run_dir(spark, "refresh_monthly_financials"), _star(spark, folder)
    published.publish(published.month_figures(star), f"{out}/figures")
    published.restatement(star, _changes(spark, folder)).write.parquet(f"{out}/restatement")
    restated = spark.read.parquet(f"{out}/restatement")
    published.refresh(spark, restated, f"{out}/figures")
    return restated


def fact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return changes.fact_as_of(read_table(spark, folder, "shipments"), _changes(spark, folder),
                              "2026-04-30 00:00:00")


def dedupe_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the kept rows and the quarantine of conflicting versions; returns kept rows."""
    out = f"{run_dir(spark, 'dedupe_shipments')}/shipments"
    changes.write_deduped(read_table(spark, folder, "shipments"), out)
    return changes.read_deduped(spark, out)


def stored_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return changes.stored_value_audit(read_table(spark, folder, "shipments"))


def shipment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return changes.status_history(_changes(spark, folder))


# --- Files: extract, exports, partitioned fact, scheduled batches -----------------

def flat_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the dashboard extract as a CSV folder and returns it read back."""
    out = f"{run_dir(spark, 'flat_extract')}/extract"
    files.write_extract_csv(_extract(spark, folder), out)
    return files.read_extract_csv(spark, out)


def read_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads an extract CSV folder (written here from the star) with its declared schema."""
    out = f"{run_dir(spark, 'read_extract_csv')}/extract"
    files.write_extract_csv(_extract(spark, folder), out)
    return files.read_extract_csv(spark, out)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the three star tables as CSV folders; returns the shipments export read back."""
    star = _star(spark, folder)
    root = run_dir(spark, "export_csv")
    written = files.export_star_csv(
        {"warehouses": star.warehouses, "customers": star.customers, "shipments": star.shipments}, root
    )
    return files.read_table_csv(spark, written["shipments"], "shipments")


def write_partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the fact partitioned by ship month; returns the folder read back."""
    out = f"{run_dir(spark, 'write_partitioned_fact')}/shipments"
    files.write_partitioned_fact(read_table(spark, folder, "shipments"), out)
    return files.read_partitioned_fact(spark, out)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return batch.dashboard_refresh(spark, _star(spark, folder), run_dir(spark, "dashboard_refresh"))


def kpi_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batch.kpi_report_batch(spark, _star(spark, folder), run_dir(spark, "kpi_report_batch"))


# --- Approximate aggregates and learned analytics ----------------------------------

def approx_transit_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_transit_percentiles(read_table(spark, folder, "shipments"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(read_table(spark, folder, "shipments"))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_customers(read_table(spark, folder, "shipments"))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return models.customer_clusters(read_table(spark, folder, "shipments"))


def delay_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return models.delay_risk_model(star.shipments, star.warehouses, star.customers)


def transit_time_model(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return models.transit_time_model(star.shipments, star.warehouses, star.customers)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.revenue_forecast(read_table(spark, folder, "shipments"))


# --- Further monitoring views -------------------------------------------------------

def delay_share_by_warehouse_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_share_by_warehouse_month(_detail(spark, folder))


def change_latency_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.change_latency_by_source(_changes(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_revenue_concentration(read_table(spark, folder, "shipments"))


def site_delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.site_delay_alerts(_detail(spark, folder))


def customer_delay_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_delay_exposure(_extract(spark, folder))


def customer_inactivity_risk(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return inactivity.inactivity_risk(star.customers, star.shipments)


# --- Shipments and values to review -------------------------------------------------

def double_booked_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return review.double_bookings(read_table(spark, folder, "shipments"))


def reopened_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return review.reopened_shipments(read_table(spark, folder, "shipments"), _changes(spark, folder))


def repair_star_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the star tables with repaired categories; returns the values that were not proper."""
    out, star = run_dir(spark, "repair_star_categories"), _star(spark, folder)
    fixed = repair.repaired(star)
    for table in repair.CATEGORIES:
        getattr(fixed, table).write.parquet(f"{out}/{table}")
    return repair.misspelt_values(star)


def delays_by_site_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.delays_by_site_backlog(read_table(spark, folder, "shipments"), _changes(spark, folder))
