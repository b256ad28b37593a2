"""Small hand-built star tables with known answers.

Six shipments across three sites and four customers, one of each status,
crossing a year boundary; worked answers are in the tests that use them.
The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from freightlens import schemas
from freightlens.sources.tables import Star

WAREHOUSES = [(1, "W1", "South", "A"), (2, "W2", "West", "B"), (3, "W3", "West", "B")]
CUSTOMERS = [
    (1, "C1", "Retail", "South"),
    (2, "C2", "Wholesale", "West"),
    (3, "C3", "Enterprise", "North"),
    (4, "C4", "Retail", "East"),
]
SHIPMENT_LINES = """\
1,2025-12-30,2026-01-02,1,1,3.9,3.9,Delivered,1000.00,200.00,150.00,50.00,25.00,1
2,2026-01-15,2026-01-20,1,2,2.0,5.5,Delayed,2000.00,400.00,351.00,49.00,12.25,0
3,2026-01-31,2026-02-04,2,3,3.0,4.0,Returned,500.00,100.00,110.00,-10.00,-10.00,0
4,2026-02-28,,1,3,2.5,2.5,Cancelled,0.00,0.00,0.00,0.00,0.00,0
5,2026-03-01,2026-03-02,2,2,1.0,1.0,Delivered,800.00,200.00,149.00,51.00,25.50,1
6,2026-03-31,,3,1,2.1,2.1,In Transit,900.00,100.00,50.00,50.00,50.00,"""


def _value(text: str, dtype):
    from pyspark.sql import types as T

    if text == "":
        return None
    if isinstance(dtype, T.LongType | T.IntegerType):
        return int(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, T.DecimalType):
        return Decimal(text)
    return text


def shipment_rows(lines: str = SHIPMENT_LINES) -> list[tuple]:
    fields = schemas.SHIPMENTS.fields
    return [tuple(_value(v, f.dataType) for v, f in zip(line.split(","), fields)) for line in lines.splitlines()]


def shipments_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else shipment_rows(), schemas.SHIPMENTS)


def star(spark: SparkSession, shipments: DataFrame | None = None) -> Star:
    return Star(
        warehouses=spark.createDataFrame(WAREHOUSES, schemas.WAREHOUSES),
        customers=spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
        shipments=shipments if shipments is not None else shipments_df(spark),
    )
