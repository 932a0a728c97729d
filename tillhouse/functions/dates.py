"""Date and time helpers. Timestamps are ``timestamp_ntz`` in UTC, so results don't depend on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)


def utc_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``dt`` is assumed to be UTC; an aware one is converted."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), utc_literal(datetime(1970, 1, 1))
    )


def date_of(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(date_of(col_name), "month")


def month_number(col_name: str) -> Column:
    """Return a month index counted from year 0, so that differences are in calendar months."""
    return (year(col_name) * 12 + month(col_name)).cast("bigint")


def hour_of(col_name: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return date_of(col_name).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(col_name)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return elapsed fractional hours, negative if ``end`` is before ``start``."""
    return seconds_between(start, end).cast("double") / 3600
