"""Helpers for timezone-naive site timestamps, independent of the session time zone and locale."""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal that supports predicate pushdown."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days(num_days: float) -> Column:
    """Return an interval of ``num_days`` days for timestamp arithmetic."""
    return F.make_dt_interval(secs=F.lit(round(num_days * SECONDS_PER_DAY)))


def days_before(timestamp: datetime, num_days: float) -> Column:
    """Return a literal for ``timestamp`` minus ``num_days``, which may be fractional."""
    return timestamp_literal(timestamp - timedelta(days=num_days))


def in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Return whether the timestamp is in the half-open range ``[start, end)``."""
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def time_bucket(
    timestamp: Column, seconds: int, origin: datetime = datetime.min
) -> Column:
    """Return the index of the ``seconds``-wide bucket, counted from 0 at an earlier ``origin``."""
    return F.call_function(
        "div", (timestamp - timestamp_literal(origin)).cast("bigint"), F.lit(seconds)
    )


def week_number(timestamp: Column | str, origin: date) -> Column:
    """Return the timestamp's week index, where week 0 starts on ``origin``."""
    return F.floor(F.datediff(timestamp, F.lit(origin)) / DAYS_PER_WEEK).cast("int")


def start_of_week(week_col: str, origin: date) -> Column:
    """Return the start timestamp of the week with the given :func:`week_number`."""
    return F.date_add(F.lit(origin), F.col(week_col) * DAYS_PER_WEEK).cast(
        "timestamp_ntz"
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def subtract_one_month(timestamp: datetime) -> datetime:
    """Subtract one calendar month. A month-end date maps to the end of the previous month."""
    prev_month_end = timestamp.replace(day=1) - timedelta(days=1)
    if timestamp.day == calendar.monthrange(timestamp.year, timestamp.month)[1]:
        return prev_month_end
    return prev_month_end.replace(day=min(timestamp.day, prev_month_end.day))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2025-12-05 14:07:09``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_day_time(timestamp: Column) -> Column:
    """Format a timestamp as ``05-DEC 14:07``."""
    month = F.element_at(F.lit(list(MONTH_NAMES)), F.month(timestamp))
    return F.format_string(
        "%02d-%s %02d:%02d",
        F.day(timestamp),
        month,
        F.hour(timestamp),
        F.minute(timestamp),
    )
