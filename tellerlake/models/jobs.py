"""Model jobs that run on an extract or a stored environment.

Predictive jobs use a time-based split: they train on earlier data and score later data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.dates import months_before
from tellerlake.models import (
    anomalies,
    closures,
    failures,
    forecast,
    merchants,
    segments,
)
from tellerlake.plans.feeds import ACCOUNTS
from tellerlake.warehouse.stored import open_bank


def transaction_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a transaction failure model and score the last three months of transactions."""
    bank = open_bank(spark, data_dir)
    return failures.failure_probabilities(bank.fact(), months_before(bank.today, 3))


def merchant_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict merchant categories from names and amounts for recent or uncategorized rows."""
    bank = open_bank(spark, data_dir)
    return merchants.predicted_categories(bank.fact(), months_before(bank.today, 3))


def account_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which open accounts will be closed within 120 days."""
    bank = open_bank(spark, data_dir)
    accounts_df = bank.clean(ACCOUNTS)
    versions_df = bank.valid_versions(ACCOUNTS)
    train_cutoff = months_before(bank.today, 8)
    score_cutoff = months_before(bank.today, 4)
    return closures.closure_probabilities(
        bank.fact(), accounts_df, versions_df, train_cutoff, score_cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by transaction activity and channel usage."""
    return segments.segment_customers(open_bank(spark, data_dir).fact())


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each branch's daily transaction count four weeks ahead."""
    bank = open_bank(spark, data_dir)
    return forecast.branch_forecasts(bank.fact(), bank.today - timedelta(weeks=4))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions for fraud analysts by deviation from their account's baseline."""
    return anomalies.anomaly_scores(open_bank(spark, data_dir).fact())
