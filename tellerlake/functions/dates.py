"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc_date(now: datetime) -> date:
    """Return the UTC date of a timezone-aware datetime."""
    if now.tzinfo is None:
        raise ValueError(f"The clock {now} needs a time zone")
    return now.astimezone(timezone.utc).date()


def months_before(today: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months before ``today``."""
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(year, month + 1, 1)


def period_index(instant: Column, duration: timedelta) -> Column:
    """Return the timestamp's tumbling window index since the Unix epoch, using integer arithmetic."""
    epoch_micros = F.unix_micros(instant)
    duration_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, duration_micros), duration_micros
    )


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    return F.pmod(period_index(instant, HOUR), F.lit(24)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def days_since(date_col: Column, today: date) -> Column:
    return F.datediff(F.lit(today), date_col)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: Column) -> Column:
    """Return a sequential month number that is continuous across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)
