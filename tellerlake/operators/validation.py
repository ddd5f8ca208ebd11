"""Validate rows against an ordered list of rules and route them by the result."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_VALID_COLUMN = "is_valid_record"
REASON_COLUMN = "quarantine_reason"
QUARANTINED_AT_COLUMN = "quarantine_timestamp"


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``test(today)`` builds column ``flag``: true, false or null (unknown)."""

    flag: str
    reason: str
    test: Callable[[date], Column]


@lru_cache(maxsize=32)
def _build_rule_expressions(
    rules: tuple[Rule, ...], today: date
) -> tuple[dict[str, Column], ...]:
    """Build the flag and result expressions, cached per date and rules for reuse across loads."""
    flag_exprs = {rule.flag: rule.test(today) for rule in rules}
    result_exprs = {
        IS_VALID_COLUMN: reduce(and_, map(F.col, flag_exprs)),
        REASON_COLUMN: F.coalesce(
            *[F.when(~F.col(rule.flag), rule.reason) for rule in rules]
        ),
    }
    return flag_exprs, result_exprs


def validate(df: DataFrame, rules: Sequence[Rule], today: date) -> DataFrame:
    """Add a flag per rule, the overall result, and the reason of the first failed rule.

    The result is false if any flag is false, otherwise null if any flag is null, otherwise true.
    """
    flag_exprs, result_exprs = _build_rule_expressions(tuple(rules), today)
    return df.withColumns(flag_exprs).withColumns(result_exprs)


def validation_columns(rules: Sequence[Rule]) -> list[str]:
    return [*(rule.flag for rule in rules), IS_VALID_COLUMN, REASON_COLUMN]


def filter_valid(validated_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the valid rows, without the columns added by ``validate``."""
    return validated_df.filter(F.col(IS_VALID_COLUMN)).drop(*validation_columns(rules))


def rejected(validated_df: DataFrame, now: datetime) -> DataFrame:
    """Return the rows that failed a rule, with a quarantine timestamp."""
    return validated_df.filter(~F.col(IS_VALID_COLUMN)).withColumn(
        QUARANTINED_AT_COLUMN, F.lit(now)
    )


def undecided(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed no rule but are missing a value needed to evaluate one."""
    return validated_df.filter(F.col(IS_VALID_COLUMN).isNull())
