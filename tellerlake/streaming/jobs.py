"""Incremental jobs that replay an extract's history as deliveries, in arrival order.

Each delivery is processed by a separate streaming query that resumes from the last checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.parsing import parse_timestamp
from tellerlake.operators import validation
from tellerlake.plans import gold, silver
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    CUSTOMERS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.session import run_concurrently
from tellerlake.sources.extract import LINEAGE_COLUMNS, MID_YEAR, stream_raw
from tellerlake.sources.replay import DeliveryReplay
from tellerlake.sources.scratch import materialize, scratch_folder, staged
from tellerlake.sources.tables import AppendTable
from tellerlake.streaming import monitors
from tellerlake.streaming.history import VALID_FROM, Scd2History
from tellerlake.streaming.runner import drain
from tellerlake.streaming.upsert import KeyedTable

DELIVERY_CUTOFFS = (datetime(2024, 1, 1, tzinfo=timezone.utc), MID_YEAR)

CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "date_of_birth",
)


def _get_valid_records(
    bank: Bank, feed: Feed, raw_df: DataFrame, parents: silver.ParentLookup
) -> DataFrame:
    validated_df = silver.validate_feed(
        feed, silver.clean(feed, raw_df), parents, bank.now
    )
    return validation.filter_valid(validated_df, feed.rules)


def _run_monitor(
    spark: SparkSession, data_dir: str, kind: type[monitors.Monitor]
) -> DataFrame:
    fact = Bank.from_extract(spark, data_dir).fact(keep=["ingestion_date"])
    monitor = kind(spark, scratch_folder(spark, "monitor"))
    for stream in DeliveryReplay(
        fact.select(*kind.inputs, "ingestion_date"), DELIVERY_CUTOFFS
    ):
        monitor.follow(stream)
    return monitor.read()


def stream_upsert_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all customer changes into a keyed table, keeping the latest valid record per key."""
    bank = Bank.from_extract(spark, data_dir)
    folder = scratch_folder(spark, "customers")
    omitted = (*LINEAGE_COLUMNS, *CUSTOMERS.unpublished)
    table = KeyedTable(spark, folder, [CUSTOMERS.key], ARRIVAL_ORDER, omit=omitted)
    for stream in DeliveryReplay(bank.raw(CUSTOMERS), DELIVERY_CUTOFFS):
        table.follow(_get_valid_records(bank, CUSTOMERS, stream, bank.keys))
    return table.read().select(CUSTOMERS.key, *CUSTOMER_DETAILS, "row_id")


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD type 2 customer history, effective from ``updated_at`` or else ingestion time."""
    bank = Bank.from_extract(spark, data_dir)
    folder = scratch_folder(spark, "history")
    history = Scd2History(spark, folder, CUSTOMERS.key, CUSTOMER_DETAILS, ARRIVAL_ORDER)
    effective_at = F.coalesce(parse_timestamp(F.col("updated_at")), "ingestion_date")
    for stream in DeliveryReplay(bank.raw(CUSTOMERS), DELIVERY_CUTOFFS):
        history.follow(
            _get_valid_records(bank, CUSTOMERS, stream, bank.keys).withColumn(
                VALID_FROM, effective_at
            )
        )
    return history.read()


def transaction_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-sent transactions into a date-partitioned table, keeping the latest valid record."""
    bank = Bank.from_extract(spark, data_dir)
    key = TRANSACTIONS.key
    accounts, deliveries = run_concurrently(
        spark,
        [
            lambda: materialize(bank.keys(ACCOUNTS)),
            lambda: DeliveryReplay(bank.raw(TRANSACTIONS), DELIVERY_CUTOFFS),
        ],
    )
    folder = scratch_folder(spark, "transactions")
    table = KeyedTable(
        spark,
        folder,
        [key],
        ARRIVAL_ORDER,
        omit=LINEAGE_COLUMNS,
        partition_by="transaction_date",
    )
    columns = (key, "row_id", "account_id", "transaction_type", "transaction_status")
    columns += ("amount", "currency", "transaction_date", "ingestion_date")

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        valid_df = _get_valid_records(
            bank, TRANSACTIONS, batch_df, lambda _: accounts
        ).filter(F.col(key) != "")
        with staged(spark, valid_df.select(*columns)) as changes:
            table.upsert(changes)

    for stream in deliveries:
        drain(stream, f"{folder}/progress", merge_batch)
    return table.read()


def join_dimension_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with the account's customer, branch and type, keeping unmatched rows."""
    accounts = Bank.from_extract(spark, data_dir).clean(ACCOUNTS)
    columns = ("row_id", "transaction_id", "account_id")
    incoming = silver.clean(
        TRANSACTIONS, stream_raw(spark, data_dir, TRANSACTIONS.name)
    )
    table = AppendTable(spark, scratch_folder(spark, "enriched"))

    def enrich_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(
            gold.with_account_details(batch_df, accounts, spread_by="row_id"), load_id
        )

    drain(incoming.select(*columns), f"{table.path}/progress", enrich_batch)
    return table.read().select(*columns, *gold.ACCOUNT_DETAILS)


def stream_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's inflows, outflows and transfers from new fact rows."""
    return _run_monitor(spark, data_dir, monitors.AccountFlows)


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and failures per channel in sliding one-hour windows to detect outages."""
    return _run_monitor(spark, data_dir, monitors.ChannelWindows)


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer-initiated transactions per account; late rows may merge sessions."""
    return _run_monitor(spark, data_dir, monitors.AccountSessions)


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three or more consecutive failures per account, revising alerts for late rows."""
    return _run_monitor(spark, data_dir, monitors.FailureStreaks)


def stream_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to their original transactions and flag unmatched reversals."""
    return _run_monitor(spark, data_dir, monitors.ReversalMatches)
