"""Declared schemas and vocabularies of the shipment star.

Every reader binds columns by name and casts to these types, so a table
never depends on the column order of the file it came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivery statuses a shipment may hold, in schema order.
STATUSES = ("Delivered", "In Transit", "Delayed", "Cancelled", "Returned")
# Statuses that mean the goods moved and so carry a delivery date.
FINISHED_STATUSES = ("Delivered", "Delayed", "Returned")
# Statuses that mean the goods have not (yet) been delivered: no delivery date.
OPEN_STATUSES = ("In Transit", "Cancelled")
# Statuses a booking may record before classification; anything else is classified.
RECORDED_FINAL_STATUSES = ("Cancelled", "Returned", "Delayed")
# Customer segments allowed by the schema.
SEGMENTS = ("Retail", "E-commerce", "Wholesale", "Enterprise")
# Regions of sites and customers.
REGIONS = ("North", "South", "East", "West", "Central")
# Display order of the status distribution chart.
STATUS_DISPLAY_ORDER = ("Delivered", "Delayed", "In Transit", "Returned", "Cancelled")
# Declared text lengths (characters) of the dimension columns.
TEXT_LIMITS = {
    "warehouses": {"warehouse_name": 100, "region": 50, "state": 50},
    "customers": {"customer_name": 100, "customer_segment": 50, "region": 50},
}
# Declared length of the status column of the fact.
STATUS_MAX_LENGTH = 20

PLANNED_DAYS = T.DecimalType(5, 1)
MONEY = T.DecimalType(12, 2)
MARGIN = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(22, 2)

WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("region", T.StringType()),
])

SHIPMENTS = T.StructType([
    T.StructField("shipment_id", T.LongType()),
    T.StructField("shipment_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("planned_transit_days", PLANNED_DAYS),
    T.StructField("actual_transit_days", PLANNED_DAYS),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("shipment_value_inr", MONEY),
    T.StructField("freight_revenue_inr", MONEY),
    T.StructField("operational_cost_inr", MONEY),
    T.StructField("profit_inr", MONEY),
    T.StructField("profit_margin_pct", MARGIN),
    T.StructField("on_time_flag", T.IntegerType()),
])
FACT_COLUMNS = tuple(SHIPMENTS.fieldNames())

# Column order of the fact as the operational system writes it to CSV:
# delivery date last.
FACT_FILE_ORDER = (
    "shipment_id", "shipment_date", "warehouse_id", "customer_id",
    "planned_transit_days", "actual_transit_days", "delivery_status",
    "shipment_value_inr", "freight_revenue_inr", "operational_cost_inr",
    "profit_inr", "profit_margin_pct", "on_time_flag", "delivery_date",
)

# The dashboard's flat extract: fact columns in file order, then the
# warehouse and customer attributes.
EXTRACT = T.StructType(
    [SHIPMENTS[c] for c in FACT_FILE_ORDER]
    + [
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("warehouse_region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("customer_region", T.StringType()),
    ]
)

BOOKINGS = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("shipment_date", T.DateType()),
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("planned_days", T.DecimalType(6, 2)),
    T.StructField("recorded_status", T.StringType()),
    T.StructField("slip_days", T.DecimalType(5, 2)),
    T.StructField("declared_value", MONEY),
    T.StructField("base_freight", MONEY),
    T.StructField("base_cost_ratio", T.DecimalType(4, 2)),
    T.StructField("delay_penalty", T.DecimalType(4, 2)),
    T.StructField("return_penalty", T.DecimalType(4, 2)),
])

SHIPMENT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + list(SHIPMENTS.fields)
    + [
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# Carrier CSV lines as received: every field is text.
CARRIER_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FACT_FILE_ORDER]
)

DATE_DIM = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)

TABLES = {
    "date_dim": DATE_DIM,
    "warehouses": WAREHOUSES,
    "customers": CUSTOMERS,
    "shipments": SHIPMENTS,
    "bookings": BOOKINGS,
    "shipment_changes": SHIPMENT_CHANGES,
    "shipment_csv_rows": CARRIER_LINES,
}
