"""Top-down forecast of daily transaction counts per branch, several weeks ahead.

Most branches have too little volume to model individually. The bank-wide total is therefore forecast
from trend, weekday and day-of-month effects, then allocated by each branch's recent share.
Training uses the full history, with exponentially decaying weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import days_since
from tellerlake.sources.scratch import materialize

# Missing dates are zero-filled up to this many days before the forecast start or after a date with data.
# Longer gaps are treated as missing data, e.g. between an outlier date in 1970 and the real history.
QUIET_DAYS = 28
# Weight half-lives in days, for the bank-wide model and for branch shares.
PATTERN_HALF_LIFE, SHARE_HALF_LIFE = 120, 60
# Cap the decay so that the weights of very old dates do not underflow to zero.
MAX_STEP_HALVINGS = 40
# Transaction count at which a branch's weekday share and overall share are weighted equally.
WEEKDAY_EVIDENCE = 200


def _weight(age_days: int, half_life: int) -> float:
    return 0.5 ** min(age_days / half_life, MAX_STEP_HALVINGS)


def bank_forecast(
    totals: Mapping[date, int], start: date, forecast_dates: Sequence[date]
) -> list[float]:
    """Forecast bank-wide counts by Poisson regression on the daily totals before ``start``."""
    if not totals:
        return [0.0] * len(forecast_dates)
    observed_ages = [(start - day).days for day in totals]
    anchor_ages = [*observed_ages, min(QUIET_DAYS, max(observed_ages))]
    ages = sorted(
        {
            age
            for anchor in anchor_ages
            for age in range(max(anchor - QUIET_DAYS, 1), anchor + 1)
        }
    )
    train_dates = [start - timedelta(days=age) for age in ages]

    def build_design_matrix(dates: Sequence[date]) -> np.ndarray:
        # Saturate the trend in the distant past, where a single outlier could otherwise bias it.
        trend = 2 * np.tanh([(day - start).days / 730 for day in dates])
        weekday = np.eye(7)[[day.weekday() for day in dates]]
        day_of_month = np.eye(31)[[day.day - 1 for day in dates]]
        return np.column_stack([np.ones(len(dates)), trend, weekday, day_of_month])

    x_train = build_design_matrix(train_dates)
    counts = np.array([totals.get(day, 0) for day in train_dates], dtype=float)
    weights = np.array([_weight(age, PATTERN_HALF_LIFE) for age in ages])
    mean_count = np.average(counts, weights=weights)
    # Part of the L2 penalty scales with volume, since random daily variation persists at any volume.
    penalty = np.diag([0.0] + [20 + mean_count / 20] * 8 + [50 + mean_count / 2] * 31)
    coefficients = np.zeros(x_train.shape[1])
    for _ in range(50):
        expected = mean_count * np.exp(x_train @ coefficients)
        gradient = x_train.T @ (weights * (counts - expected)) - penalty @ coefficients
        neg_hessian = (x_train.T * (weights * expected)) @ x_train + penalty
        coefficients += np.clip(np.linalg.solve(neg_hessian, gradient), -1, 1)
    return (
        mean_count * np.exp(build_design_matrix(forecast_dates) @ coefficients)
    ).tolist()


def branch_forecasts(
    fact_df: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily forecast and actual counts from ``start`` for every branch with prior history."""
    forecast_dates = [start + timedelta(days=offset) for offset in range(horizon_days)]
    daily_df = materialize(fact_df.groupBy("branch_id", "transaction_date").count())
    history_df = daily_df.withColumn(
        "ago", days_since(F.col("transaction_date"), start)
    ).filter("ago > 0")
    # At most one row per day of history is collected to the driver.
    totals = dict(history_df.groupBy("transaction_date").sum("count").collect())

    weekday_volume = [0.0] * 7
    for day, total in sorted(totals.items()):
        weekday_volume[day.weekday()] += total * _weight(
            (start - day).days, SHARE_HALF_LIFE
        )
    calendar_sql = ", ".join(
        f"DATE '{day}', {day.weekday()}, {weekday_volume[day.weekday()]}D, {total}D"
        for day, total in zip(
            forecast_dates, bank_forecast(totals, start, forecast_dates)
        )
    )

    weighted_count = (
        f"count * pow(0.5, least(ago / {SHARE_HALF_LIFE}, {MAX_STEP_HALVINGS}))"
    )
    volumes_sql = ", ".join(
        f"sum(if(weekday(transaction_date) = {n}, {weighted_count}, 0))"
        for n in range(7)
    )
    branches_df = history_df.groupBy("branch_id").agg(
        F.expr(f"array({volumes_sql}) AS volumes"),
        F.expr(f"sum({weighted_count}) / {sum(weekday_volume) or 1.0}D AS share"),
    )
    branch_dates_df = branches_df.selectExpr(
        "*",
        f"stack({len(forecast_dates)}, {calendar_sql}) AS (forecast_date, weekday, bank_volume, bank_count)",
    )
    observed = "volumes[weekday]"
    expected = "share * bank_volume"
    weekday_factor = (
        f"({observed} + {WEEKDAY_EVIDENCE}) / ({expected} + {WEEKDAY_EVIDENCE})"
    )
    actual_df = daily_df.toDF("branch_id", "forecast_date", "actual_count")
    return branch_dates_df.join(
        actual_df, ["branch_id", "forecast_date"], "left"
    ).selectExpr(
        "branch_id",
        "forecast_date",
        "coalesce(actual_count, 0) AS actual_count",
        f"round(bank_count * share * {weekday_factor}, 4) AS forecast_count",
    )
