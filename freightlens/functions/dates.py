"""Calendar labels derived from date and timestamp columns.

Timestamps are instants; their calendar day is taken in UTC by arithmetic on
the epoch, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_period(d: Column) -> Column:
    """The ``yyyy-MM`` period of a date, e.g. 2026-01."""
    return F.date_format(d, "yyyy-MM")


def month_label(d: Column) -> Column:
    """Three-letter English month, hyphen, four-digit year, e.g. Jan-2026."""
    return F.date_format(d, "MMM-yyyy")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. Tuesday."""
    return F.date_format(d, "EEEE")


def month_index(d: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return F.year(d) * 12 + F.month(d) - 1


def epoch_day(d: Column) -> Column:
    """Days since 1970-01-01, an integer usable as a RANGE window key."""
    return F.unix_date(d)


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC clock hour that a timestamp lies in."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_instant(at: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time (``2026-04-30 00:00:00``) or an aware datetime."""
    if isinstance(at, dt.datetime):
        if at.tzinfo is not None:
            at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = at.isoformat(sep=" ")
    else:
        text = str(at)
    return F.lit(f"{text}+00:00").cast("timestamp")
