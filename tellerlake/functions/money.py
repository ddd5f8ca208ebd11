"""Money helpers. Amounts arrive as doubles; jobs that need exact totals cast to decimal first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
MAX_BOOKABLE_AMOUNT = 1e15


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_bookable(amount: Column) -> Column:
    """Check that the amount is small enough for ``to_cents`` to cast without overflow."""
    return F.abs(amount) < MAX_BOOKABLE_AMOUNT


def to_cents(amount: Column) -> Column:
    """Cast the amount to a decimal with two places, rounding half up."""
    return amount.try_cast("decimal(18,2)")


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum the amounts where the condition is true, returning 0 if no rows match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
