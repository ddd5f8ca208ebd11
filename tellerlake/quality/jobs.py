"""Data quality reports on an extract or a stored environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.quality import outcomes, values
from tellerlake.warehouse.stored import open_bank


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw dates, timestamps and numbers that fail to parse and become null."""
    return values.find_unparseable_values(open_bank(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts against duplicate, clean, quarantined and undecided counts."""
    return outcomes.reconcile_row_counts(open_bank(spark, data_dir))


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often each rule fails, sets the quarantine reason, or is the only failed rule."""
    return outcomes.summarize_rule_failures(open_bank(spark, data_dir))


def undecided_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and transactions that reach neither the clean table nor quarantine."""
    return outcomes.find_undecided_records(open_bank(spark, data_dir))


def rejection_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace transaction foreign key failures to the customer, branch or account that caused them."""
    return outcomes.find_root_causes(open_bank(spark, data_dir))


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records dropped as duplicates and the columns that differ from the retained record."""
    return outcomes.find_dropped_duplicates(open_bank(spark, data_dir))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record outcomes per source file to identify low-quality files."""
    return outcomes.summarize_file_outcomes(open_bank(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, padding, cardinality and most frequent value."""
    return values.profile_columns(open_bank(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of clean transactions and how many dates each daily load covers."""
    return values.measure_arrival_delays(
        open_bank(spark, data_dir).accepted(TRANSACTIONS)
    )


def transaction_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published transactions that are inconsistent internally or with their account."""
    bank = open_bank(spark, data_dir)
    return values.find_inconsistent_transactions(
        bank.fact(), bank.dim_account(), bank.cleaned(TRANSACTIONS)
    )
