"""Dry runs of individual pipeline steps over a full extract.

Each job shows a step's input alongside its output, so that a data steward can trace how a record
was processed, or test a rule change without running the pipeline.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions import text
from tellerlake.operators import joins, validation
from tellerlake.operators.validation import (
    QUARANTINED_AT_COLUMN,
    REASON_COLUMN,
    IS_VALID_COLUMN,
)
from tellerlake.plans import gold, kpis
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Feed

CALLER_GROUPS = {
    "engineer": ("ANALYST", gold.PRIVILEGED_GROUP),
    "analyst": ("ANALYST",),
}


def _evaluate_rule(
    spark: SparkSession, data_dir: str, feed: Feed, flag: str, *inputs: str
) -> DataFrame:
    """Evaluate one rule on every record and return its cleaned inputs and resulting flag."""
    bank = Bank.from_extract(spark, data_dir)
    (rule,) = (candidate for candidate in feed.rules if candidate.flag == flag)
    return bank.cleaned(feed).select(
        "row_id", *inputs, rule.test(bank.today).alias(flag)
    )


def _parse_column(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    raw_df = Bank.from_extract(spark, data_dir).raw(TRANSACTIONS)
    parsed_col = TRANSACTIONS.cleaned[name].alias(name)
    return raw_df.select("row_id", F.col(name).alias("raw_value"), parsed_col)


def _mask_column(
    spark: SparkSession, data_dir: str, name: str, mask: Callable[[Column], Column]
) -> DataFrame:
    customers = Bank.from_extract(spark, data_dir).cleaned(CUSTOMERS)
    return customers.select("row_id", mask(F.col(name)).alias(name))


def mask_contacts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show contact details by caller: unmasked for an engineer and masked for an analyst."""
    bank = Bank.from_extract(spark, data_dir)
    columns = ("customer_id", "full_name", "email", "phone")
    views = [
        bank.dim_customer(groups).select(F.lit(caller).alias("caller"), *columns)
        for caller, groups in CALLER_GROUPS.items()
    ]
    return reduce(DataFrame.union, views)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer record's text columns after trimming and case normalization."""
    customers = Bank.from_extract(spark, data_dir).cleaned(CUSTOMERS)
    return customers.select(
        "row_id", "first_name", "last_name", "email", "phone", "address"
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and parsed value of each booking date."""
    return _parse_column(spark, data_dir, "transaction_date")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and parsed value of each transaction timestamp."""
    return _parse_column(spark, data_dir, "transaction_timestamp")


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and parsed value of each amount."""
    return _parse_column(spark, data_dir, "amount")


def check_required_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer record has an ID."""
    return _evaluate_rule(
        spark, data_dir, CUSTOMERS, "is_valid_customer_id", "customer_id"
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer record has a first and last name."""
    return _evaluate_rule(
        spark, data_dir, CUSTOMERS, "is_valid_name", "first_name", "last_name"
    )


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer record has a well-formed email address."""
    return _evaluate_rule(spark, data_dir, CUSTOMERS, "is_valid_email", "email")


def check_optional_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each date of birth is null or within a plausible range."""
    return _evaluate_rule(spark, data_dir, CUSTOMERS, "is_valid_date", "date_of_birth")


def check_domain_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each branch record has an allowed type; a null type fails."""
    return _evaluate_rule(
        spark, data_dir, BRANCHES, "is_valid_branch_type", "branch_type"
    )


def check_domain_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transaction record has an allowed channel; a null channel yields null."""
    return _evaluate_rule(
        spark, data_dir, TRANSACTIONS, "is_valid_channel", "transaction_channel"
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account's opening date is neither in the future nor after its closing date."""
    return _evaluate_rule(
        spark, data_dir, ACCOUNTS, "is_valid_dates", "opening_date", "closing_date"
    )


def check_status_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account record's status is consistent with its closing date."""
    inputs = ("account_status", "closing_date")
    return _evaluate_rule(spark, data_dir, ACCOUNTS, "is_valid_status_date", *inputs)


def check_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transaction record has a positive amount."""
    return _evaluate_rule(spark, data_dir, TRANSACTIONS, "is_valid_amount", "amount")


def check_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transaction record has a timestamp, and a date that is not in the future."""
    inputs = ("transaction_date", "transaction_timestamp")
    return _evaluate_rule(spark, data_dir, TRANSACTIONS, "is_valid_dates", *inputs)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of accounts with any valid record, not necessarily their first."""
    valid_df = Bank.from_extract(spark, data_dir).valid_versions(ACCOUNTS)
    return joins.distinct_keys(valid_df, ACCOUNTS.key)


def join_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transaction record references an account in the clean table."""
    validated_df = Bank.from_extract(spark, data_dir).judged(TRANSACTIONS)
    return validated_df.select("row_id", "account_id", "is_valid_account")


def validate_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each account record's six rule flags and overall validation result."""
    validated_df = Bank.from_extract(spark, data_dir).judged(ACCOUNTS)
    return validated_df.select(
        "row_id", *(rule.flag for rule in ACCOUNTS.rules), IS_VALID_COLUMN
    )


def validate_first_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the quarantine reason from each transaction record's first failed rule, if any."""
    return (
        Bank.from_extract(spark, data_dir)
        .judged(TRANSACTIONS)
        .select("row_id", REASON_COLUMN)
    )


def route_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account records that pass validation, including duplicates."""
    valid_df = Bank.from_extract(spark, data_dir).valid_versions(ACCOUNTS)
    return valid_df.select("row_id", *ACCOUNTS.columns)


def route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account records that fail validation, including duplicates."""
    bank = Bank.from_extract(spark, data_dir)
    rejected_df = validation.rejected(bank.judged(ACCOUNTS), bank.now)
    return rejected_df.select(
        "row_id", "account_id", "file_name", REASON_COLUMN, QUARANTINED_AT_COLUMN
    )


def derive_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer record's full name."""
    customers = Bank.from_extract(spark, data_dir).cleaned(CUSTOMERS)
    full_name = text.full_name(F.col("first_name"), F.col("last_name"))
    return customers.select("row_id", full_name.alias("full_name"))


def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer record's email address, masked as it would be published."""
    return _mask_column(spark, data_dir, "email", text.mask_email)


def mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer record's phone number, masked as it would be published."""
    return _mask_column(spark, data_dir, "phone", text.mask_phone)


def derive_days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each clean branch's opening date and days since opening."""
    branches = Bank.from_extract(spark, data_dir).dim_branch()
    return branches.select("branch_id", "opening_date", "days_since_opening")


def derive_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account record's age in days and active flag."""
    bank = Bank.from_extract(spark, data_dir)
    accounts = bank.cleaned(ACCOUNTS)
    dates_df = accounts.select(
        "row_id", "account_status", "opening_date", "closing_date"
    )
    return dates_df.withColumns(gold.account_activity_columns(bank.today))


def derive_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transaction record's year, quarter, month, weekday and hour."""
    transactions = Bank.from_extract(spark, data_dir).cleaned(TRANSACTIONS)
    dates_df = transactions.select(
        "row_id", "transaction_date", "transaction_timestamp"
    )
    return dates_df.withColumns(gold.calendar_parts())


def derive_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive success and failure flags from each transaction record's status."""
    transactions = Bank.from_extract(spark, data_dir).cleaned(TRANSACTIONS)
    return transactions.select("row_id", "transaction_status").withColumns(
        gold.status_flags()
    )


def filter_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful fact rows used by the total value and total count KPIs."""
    fact = Bank.from_extract(spark, data_dir).fact()
    return kpis.successful(fact).select("transaction_id", "account_id", "amount")
