"""Fraud and know-your-customer (KYC) jobs that run on an extract or a stored environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.feeds import ACCOUNTS, CUSTOMERS
from tellerlake.risk import networks, sequences
from tellerlake.warehouse.stored import open_bank


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges: matching payments with different IDs within two minutes."""
    return sequences.find_double_charges(open_bank(spark, data_dir).fact())


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour account activity for each transaction."""
    return sequences.compute_velocity(open_bank(spark, data_dir).fact())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions over eight times the median for their account, type and currency."""
    return sequences.find_amount_outliers(open_bank(spark, data_dir).fact())


def failed_transaction_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed transaction was successfully retried within ten minutes."""
    return sequences.match_retries(open_bank(spark, data_dir).fact())


def account_state_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the point-in-time account status, tier and interest rate."""
    bank = open_bank(spark, data_dir)
    return sequences.join_account_state_as_of(
        bank.fact(), bank.valid_versions(ACCOUNTS)
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by exact birth date and fuzzy name match."""
    return networks.near_duplicates(open_bank(spark, data_dir).clean(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked, directly or transitively, by an email address or phone number."""
    return networks.find_identity_clusters(open_bank(spark, data_dir).clean(CUSTOMERS))


def transfer_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfer hops from each account to the nearest dormant or closed account."""
    bank = open_bank(spark, data_dir)
    return networks.compute_transfer_exposure(bank.fact(), bank.dim_account())
