"""Account reports: portfolio composition, retention, inactivity and recurring payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import days_since, month_index, month_start
from tellerlake.functions.money import is_finite
from tellerlake.plans import terms


def portfolio_cube(accounts: DataFrame) -> DataFrame:
    """Aggregate accounts by every combination of type, tier and status.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up columns: type 4, tier 2, status 1.
    """
    return (
        accounts.cube("account_type", "account_tier", "account_status")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("account_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.avg("interest_rate").alias("avg_interest_rate"),
            F.avg("account_age_days").alias("avg_age_days"),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def cohort_retention(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the share of each opening-month cohort with a completed transaction, per month."""
    cohort_month = month_start(F.col("opening_date")).alias("cohort_month")
    account_cohorts = accounts.filter("account_id IS NOT NULL").select(
        "account_id", cohort_month
    )
    cohort_sizes = account_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    month = month_index(F.col("transaction_date")).alias("month")
    active_counts = (
        fact.filter(terms.is_completed())
        .select("account_id", month)
        .distinct()
        .join(account_cohorts, "account_id")
        .withColumn(
            "months_since_opening", F.col("month") - month_index(F.col("cohort_month"))
        )
        .filter("months_since_opening >= 0")
        .groupBy("cohort_month", "months_since_opening")
        .agg(F.count("*").alias("active_accounts"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since_opening",
        "cohort_size",
        "active_accounts",
        "active_accounts / cohort_size AS retention",
    )


def find_inactive_accounts(
    fact: DataFrame, accounts: DataFrame, today: date, min_idle_days: int = 180
) -> DataFrame:
    """Find Active accounts idle for at least ``min_idle_days`` since last customer use or opening."""
    last_activity = (
        fact.filter(terms.is_completed() & terms.is_customer_initiated())
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_activity_date"))
    )
    idle_days = days_since(
        F.greatest("last_activity_date", "opening_date"), today
    ).alias("idle_days")
    return (
        accounts.filter("is_active AND account_id IS NOT NULL")
        .join(last_activity, "account_id", "left")
        .select(
            "account_id", "customer_id", "branch_id", "last_activity_date", idle_days
        )
        .filter(F.col("idle_days") >= min_idle_days)
    )


def find_recurring_payments(fact: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which an account paid a merchant the same amount."""
    payment_keys = ["account_id", "merchant_name", "amount"]
    monthly_payments = (
        fact.filter(terms.is_merchant_payment() & is_finite(F.col("amount")))
        .groupBy(*payment_keys, month_start(F.col("transaction_date")).alias("month"))
        .count()
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_number = F.row_number().over(Window.partitionBy(*payment_keys).orderBy("month"))
    return (
        monthly_payments.withColumn("run", month_index(F.col("month")) - row_number)
        .groupBy(*payment_keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("count").alias("payment_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )
