"""Exact ratios and rounding on Spark columns.

All money and transit arithmetic stays in DECIMAL so that rounding is half
away from zero on the exact value. Counts are cast to DECIMAL before they
divide: a DOUBLE quotient such as 12.35 may be stored as 12.3499... and
round the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"


def as_exact(col: Column) -> Column:
    """An integral count or flag sum as a DECIMAL, ready for exact division."""
    return col.cast(COUNT_DECIMAL)


def percent(num: Column, den: Column, places: int = 1) -> Column:
    """num * 100 / den rounded half away from zero, as DOUBLE; NULL when den is 0."""
    return F.round(F.try_divide(num * F.lit(100), den), places).cast("double")


def rounded(value: Column, places: int) -> Column:
    """A DECIMAL value rounded half away from zero, as DOUBLE."""
    return F.round(value, places).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values of a DECIMAL column, kept DECIMAL.

    ``avg`` of a DECIMAL keeps only a few extra places, so rounding its result
    again would round twice; sum over count keeps the quotient exact enough.
    """
    return F.try_divide(F.sum(col), as_exact(F.count(col)))


def summed_money(col: Column) -> Column:
    """Sum of a money column with the report type DECIMAL(22,2)."""
    return F.sum(col).cast("decimal(22,2)")
