"""Predicates for building validation rules. Only ``is_one_of`` can return null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted email address format, and the earliest plausible birth or opening date.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
EARLIEST_DATE = date(1900, 1, 1)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def filled(*values: Column) -> Column:
    """Check that all values are non-null and non-empty. Whitespace counts as non-empty."""
    return is_true(reduce(and_, [value != "" for value in values]))


def is_email(value: Column) -> Column:
    return is_true(value.rlike(EMAIL_PATTERN))


def is_one_of(value: Column, allowed: Sequence[str]) -> Column:
    """Check that the value is in ``allowed`` (case-sensitive). Return null for a null value."""
    return value.isin(*allowed)


def is_plausible_date(value: Column, today: date) -> Column:
    """Check that the date is null or between 1900-01-01 and ``today``, inclusive."""
    return F.coalesce(value.between(EARLIEST_DATE, today), F.lit(True))


def is_valid_period(start: Column, end: Column, today: date) -> Column:
    """Check that ``start`` is on or before both ``today`` and ``end``, ignoring a null ``end``."""
    return is_true(start <= F.least(end, F.lit(today)))


def closing_fits_status(status: Column, closing_date: Column) -> Column:
    """Check that Closed accounts have a closing date and Active accounts do not."""
    invalid_status = F.when(closing_date.isNull(), "Closed").otherwise("Active")
    return ~status.eqNullSafe(invalid_status)


def positive(value: Column) -> Column:
    """Check that the value is greater than zero. In Spark's ordering, NaN and Infinity both pass."""
    return is_true(value > 0)


def has_occurred(booking_date: Column, timestamp: Column, today: date) -> Column:
    """Check that the booking date is on or before ``today``. The timestamp need only be non-null."""
    return is_true(booking_date <= today) & timestamp.isNotNull()
