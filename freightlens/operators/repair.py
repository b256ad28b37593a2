"""Bringing misspelt categories of the star to their proper spelling.

A value is repaired if it differs from a proper one only in surrounding spaces
and the case of ASCII letters. Nothing is guessed: every other value stays.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.schemas import REGIONS, SEGMENTS, STATUSES
from freightlens.sources.tables import Star

CATEGORIES = {
    "warehouses": {"region": REGIONS},
    "customers": {"customer_segment": SEGMENTS, "region": REGIONS},
    "shipments": {"delivery_status": STATUSES},
}


def proper_value(value: Column, proper: tuple[str, ...]) -> Column:
    """The proper spelling of a value, NULL if it has none."""
    plain = F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(*[F.when(plain == p.lower(), F.lit(p)) for p in proper])


def repaired(star: Star) -> Star:
    """The star with proper spellings; all rows, other columns and values without a repair are as stored."""
    tables = {}
    for table, columns in CATEGORIES.items():
        fixed = {c: F.coalesce(proper_value(F.col(c), proper), F.col(c)) for c, proper in columns.items()}
        tables[table] = getattr(star, table).withColumns(fixed)
    return Star(**tables)


def misspelt_values(star: Star) -> DataFrame:
    """Each stored value that is not proper, its repair if there is one, and how many rows hold it."""
    parts = []
    for table, columns in CATEGORIES.items():
        for c, proper in columns.items():
            counted = getattr(star, table).filter(~F.col(c).isin(*proper)).groupBy(F.col(c).alias("stored_value")).count()
            parts.append(counted.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "stored_value",
                proper_value(F.col("stored_value"), proper).alias("repaired_value"), F.col("count").alias("rows"),
            ))
    return reduce(DataFrame.unionByName, parts)
