"""Time arithmetic on `timestamp_ntz` values in UTC.

Values are never converted to time-zone-aware timestamps, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_dt_interval,
    to_date,
    to_timestamp_ntz,
    trunc,
)

from adledger.periods import start_of_day


def timestamp_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    if value.tzinfo is not None:
        raise ValueError(f"{value} has a time zone; give UTC times without one")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def interval_lit(duration: timedelta) -> Column:
    """Return a day-time interval literal, truncated to whole seconds."""
    return expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def at_hour(day: Column | str, hour: Column | str) -> Column:
    """Build a timestamp from a date and an hour; null if the hour is null."""
    return to_timestamp_ntz(day) + make_dt_interval(lit(0), hour)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(to_date(timestamp), F.hour(timestamp))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp. Indexes increase with time."""
    return floor(
        (timestamp - timestamp_lit(datetime.min)).cast("long")
        / int(width.total_seconds())
    )


def in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Match timestamps in `[start, end)`. Supports Parquet predicate pushdown."""
    return (timestamp >= timestamp_lit(start)) & (timestamp < timestamp_lit(end))


def on_dates(timestamp: Column, dates: Iterable[date]) -> Column:
    """Match timestamps on any of the dates. Includes an overall range filter for Parquet predicate pushdown."""
    sorted_dates = sorted(set(dates))
    if not sorted_dates:
        return lit(False)
    first, last = sorted_dates[0], sorted_dates[-1]
    in_range = timestamp.between(
        timestamp_lit(start_of_day(first)),
        timestamp_lit(datetime.combine(last, time.max)),
    )
    has_gaps = (last - first).days >= len(sorted_dates)
    return (
        in_range & to_date(timestamp).isin(list(map(date_literal, sorted_dates)))
        if has_gaps
        else in_range
    )


def month_start(day: str = "event_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(day, "month").alias("month_start")
