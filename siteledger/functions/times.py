"""UTC date and period helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    make_date,
    unix_micros,
    weekday,
)

from siteledger.functions.quantities import floor_div


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def iso_week_start(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO week. Week 1 is the week containing January 4."""
    jan_4 = make_date(year, lit(1), lit(4))
    return date_add(jan_4, (week - 1) * 7 - weekday(jan_4))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))
