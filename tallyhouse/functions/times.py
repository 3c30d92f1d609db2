"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    lit,
    make_dt_interval,
    trunc,
    when,
)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret it in the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(col_name: str) -> Column:
    """Return the date part of a timestamp column."""
    return col(col_name).cast("date")


def week_of(col_name: str) -> Column:
    """Truncate a timestamp or date column to the start of its week (Monday)."""
    return trunc(day_of(col_name), "week")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return trunc(day_of(col_name), "month")


def is_in_days(date_col: Column, dates: Collection[date | str | None]) -> Column:
    """Return whether ``date_col`` is in ``dates``. Supports partition and file pruning and is never null."""
    is_in_dates = date_col.isin(
        [expr(f"DATE '{day}'") for day in dates if day is not None]
    )
    return (
        date_col.isNull() | is_in_dates
        if None in dates
        else date_col.isNotNull() & is_in_dates
    )


def ceil_to_day(col_name: str) -> Column:
    """Round a timestamp column up to a date. Timestamps at exactly midnight keep their date."""
    day = day_of(col_name)
    return when(col(col_name) > day.cast("timestamp_ntz"), date_add(day, 1)).otherwise(
        day
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp + make_dt_interval(secs=seconds)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970-01-01 00:00:00."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 00:00:00 to a ``timestamp_ntz``."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), seconds)
