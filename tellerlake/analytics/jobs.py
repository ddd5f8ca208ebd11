"""Business reports on an extract or a stored environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.analytics import accounts, balances, customers, sketches, volumes
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.scratch import scratch_folder
from tellerlake.sources.tables import SnapshotTable
from tellerlake.warehouse.stored import open_bank


def monthly_kpi_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed volume per month and currency, with month-over-month growth and YTD totals."""
    return volumes.monthly_by_currency(open_bank(spark, data_dir).fact())


def branch_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transactions and customers from branches to cities, states, regions and the bank."""
    bank = open_bank(spark, data_dir)
    return volumes.geography_rollup(bank.fact(), bank.dim_branch())


def channel_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction counts per channel and the failure rate, by weekday and hour."""
    return volumes.channel_load(open_bank(spark, data_dir).fact())


def top_merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by spend in each category and currency."""
    return volumes.top_merchants(open_bank(spark, data_dir).fact())


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide profile per customer from the dimension and fact tables."""
    bank = open_bank(spark, data_dir)
    return customers.build_customer_profiles(
        bank.fact(), bank.dim_account(), bank.dim_customer()
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on the recency, frequency and value of their payments."""
    bank = open_bank(spark, data_dir)
    return customers.rfm_scores(bank.fact(), bank.today)


def account_portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts by every combination of type, tier and status."""
    return accounts.portfolio_cube(open_bank(spark, data_dir).dim_account())


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly account retention for each opening-month cohort."""
    bank = open_bank(spark, data_dir)
    return accounts.cohort_retention(bank.fact(), bank.dim_account())


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Active accounts with no customer-initiated activity for at least 180 days."""
    bank = open_bank(spark, data_dir)
    return accounts.find_inactive_accounts(bank.fact(), bank.dim_account(), bank.today)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions and standing orders: the same payment in 3 or more consecutive months."""
    return accounts.find_recurring_payments(open_bank(spark, data_dir).fact())


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance after every posting."""
    return balances.running_balances(open_bank(spark, data_dir).fact())


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build last year's monthly statements for every account, including months with no activity."""
    bank = open_bank(spark, data_dir)
    return balances.monthly_statements(
        bank.fact(), bank.dim_account(), bank.today.year - 1
    )


def monthly_interest_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last year's interest accrued on end-of-day balances alongside the interest credited."""
    bank = open_bank(spark, data_dir)
    return balances.interest_accruals(
        bank.fact(), bank.dim_account(), bank.today.year - 1
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of active customers per month and channel, and estimate distinct counts."""
    table = SnapshotTable(spark, scratch_folder(spark, "customer-sketches"))
    table.replace(sketches.customer_sketches(open_bank(spark, data_dir).fact()))
    return sketches.active_customers(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type and currency, for setting limits."""
    return sketches.amount_quantiles(open_bank(spark, data_dir).fact())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and merchants that each make up 0.5% or more of the raw transactions."""
    raw_transactions = open_bank(spark, data_dir).raw(TRANSACTIONS)
    return sketches.heavy_hitters(raw_transactions, ["account_id", "merchant_name"])
