"""The star schema: three dimensions and the transaction fact table, joined on natural keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import to_utc_date, days_since, utc_hour
from tellerlake.functions.text import full_name, mask_email, mask_phone
from tellerlake.operators.joins import lookup
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES

# Members of this group see unmasked contact details.
PRIVILEGED_GROUP = "DATA ENGINEER"

# Account attributes denormalized onto each transaction.
ACCOUNT_DETAILS = ("customer_id", "branch_id", "account_type")

# The published columns of the fact table, in order.
FACT_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "branch_id",
    "transaction_type",
    "transaction_channel",
    "transaction_status",
    "merchant_name",
    "merchant_category",
    "reference_number",
    "amount",
    "currency",
    "transaction_date",
    "transaction_timestamp",
    "transaction_year",
    "transaction_quarter",
    "transaction_month",
    "transaction_day_of_week",
    "transaction_hour",
    "account_type",
    "is_successful",
    "is_failed",
    "fact_loaded_at",
)


def dim_customer(
    customers: DataFrame, now: datetime, groups: Collection[str] = ()
) -> DataFrame:
    """Build the customer dimension, masking email and phone for unprivileged callers."""
    profiles_df = customers.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        "phone",
        "address",
        "date_of_birth",
        F.lit(now).alias("dim_updated_at"),
    )
    if PRIVILEGED_GROUP in set(groups):
        return profiles_df
    return profiles_df.withColumns(
        {"email": mask_email(F.col("email")), "phone": mask_phone(F.col("phone"))}
    )


def dim_branch(branches: DataFrame, now: datetime) -> DataFrame:
    """Build the branch dimension, with location and days since opening."""
    return branches.select(*BRANCHES.columns).withColumns(
        {
            "days_since_opening": days_since(F.col("opening_date"), to_utc_date(now)),
            "dim_updated_at": F.lit(now),
        }
    )


def account_activity_columns(today: date) -> dict[str, Column]:
    """Return the account age and active flag expressions.

    Age is measured to ``today`` for Active accounts, otherwise to the closing date (null if none).
    """
    is_active = F.col("account_status").eqNullSafe("Active")
    end_date = F.when(is_active, today).otherwise(F.col("closing_date"))
    return {
        "account_age_days": F.datediff(end_date, "opening_date"),
        "is_active": is_active,
    }


def dim_account(accounts: DataFrame, now: datetime) -> DataFrame:
    """Build the account dimension, with product attributes, age in days and an active flag."""
    derived_cols = account_activity_columns(to_utc_date(now)) | {
        "dim_updated_at": F.lit(now)
    }
    return accounts.select(*ACCOUNTS.columns).withColumns(derived_cols)


def calendar_parts() -> dict[str, Column]:
    """Return the booking date's year, quarter, month and weekday (Sunday = 1), and the UTC hour."""
    funcs = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "day_of_week": F.dayofweek,
    }
    date_parts = {
        f"transaction_{name}": func("transaction_date") for name, func in funcs.items()
    }
    return date_parts | {"transaction_hour": utc_hour(F.col("transaction_timestamp"))}


def status_flags() -> dict[str, Column]:
    """Return additive 0/1 success and failure flags. Both are 0 for a Reversed transaction."""
    status = F.col("transaction_status")
    return {
        "is_successful": status.eqNullSafe("Completed").cast("int"),
        "is_failed": status.eqNullSafe("Failed").cast("int"),
    }


def with_account_details(
    transactions: DataFrame, accounts: DataFrame, spread_by: str = "transaction_id"
) -> DataFrame:
    """Enrich transactions with the account's customer, branch and type; null if unmatched.

    Existing transaction columns with the same names are replaced.
    """
    lookup_df = accounts.select("account_id", *ACCOUNT_DETAILS)
    return lookup(
        transactions.drop(*ACCOUNT_DETAILS),
        lookup_df,
        ["account_id"],
        spread_by=spread_by,
    )


def build_fact_transactions(
    enriched_df: DataFrame, now: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from clean, account-enriched transactions, retaining the ``keep`` columns."""
    derived_cols = calendar_parts() | status_flags() | {"fact_loaded_at": F.lit(now)}
    return enriched_df.withColumns(derived_cols).selectExpr(*FACT_COLUMNS, *keep)
