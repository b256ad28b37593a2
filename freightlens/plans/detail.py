"""The two denormalised shapes every report reads.

* ``shipment_detail`` is the analysts' view: the fact joined to warehouses,
  customers and the ship-date calendar fields, without dimension ids. Rows
  whose keys match no dimension row, or that have no ship date, drop.
* ``flat_extract`` is the dashboard's 20-column file: the fact in file order
  plus warehouse and customer attributes, ids kept, NULL ship dates kept.

Both are lazy plans; reports select only the columns they need and Catalyst
prunes the rest down to the Parquet scan.

Join strategy: no join is forced. Spark broadcasts a dimension only when its
estimated (and, under adaptive execution, measured) size is below
``spark.sql.autoBroadcastJoinThreshold``: the site list (tens of rows)
always is; the customer dimension grows with the business and is broadcast
while small, otherwise sort-merged with the skewed partitions of hot
customers split (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_label
from freightlens.schemas import FACT_FILE_ORDER
from freightlens.sources.tables import Star

DETAIL_COLUMNS = (
    "shipment_id", "shipment_date", "ship_year", "ship_month_num", "ship_month_name",
    "ship_quarter", "delivery_date", "warehouse_name", "warehouse_region",
    "customer_name", "customer_segment", "customer_region",
    "planned_transit_days", "actual_transit_days", "delivery_status",
    "shipment_value_inr", "freight_revenue_inr", "operational_cost_inr",
    "profit_inr", "profit_margin_pct", "on_time_flag",
)


def _warehouse_side(warehouses: DataFrame) -> DataFrame:
    return warehouses.select(
        "warehouse_id", "warehouse_name",
        F.col("region").alias("warehouse_region"), "state",
    )


def _customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_name", "customer_segment",
        F.col("region").alias("customer_region"),
    )


def shipment_detail(star: Star) -> DataFrame:
    """Each dated shipment joined to its warehouse, customer and calendar fields."""
    s = star.shipments.filter(F.col("shipment_date").isNotNull())
    joined = (
        s.join(_warehouse_side(star.warehouses), "warehouse_id")
        .join(_customer_side(star.customers), "customer_id")
    )
    d = F.col("shipment_date")
    return joined.select(
        "shipment_id",
        "shipment_date",
        F.year(d).alias("ship_year"),
        F.month(d).alias("ship_month_num"),
        month_label(d).alias("ship_month_name"),
        F.quarter(d).alias("ship_quarter"),
        *DETAIL_COLUMNS[6:],
    )


def flat_extract(star: Star) -> DataFrame:
    """The dashboard's 20-column extract: fact columns in file order plus attributes."""
    joined = (
        star.shipments.join(_warehouse_side(star.warehouses), "warehouse_id")
        .join(_customer_side(star.customers), "customer_id")
    )
    return joined.select(
        *FACT_FILE_ORDER,
        "warehouse_name", "warehouse_region", "state",
        "customer_name", "customer_segment", "customer_region",
    )
