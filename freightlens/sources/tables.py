"""Typed loads of the star and its raw feeds.

Parquet tables are read by column name and cast to the declared schema, so
that a file with extra or reordered columns still yields the declared table.
(CSV exports are read by ``sources.files``, also binding by header name.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens import schemas


@dataclass(frozen=True)
class Star:
    """The three tables every report reads."""

    warehouses: DataFrame
    customers: DataFrame
    shipments: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types, in schema order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the star or its feeds, stored as ``<folder>/<table>.parquet``."""
    return conform(spark.read.parquet(table_path(folder, table)), schemas.TABLES[table])


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(
        warehouses=read_table(spark, folder, "warehouses"),
        customers=read_table(spark, folder, "customers"),
        shipments=read_table(spark, folder, "shipments"),
    )

