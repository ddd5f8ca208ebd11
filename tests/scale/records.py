"""Generate raw feeds of any size. All customers, accounts and payments are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Feed

VALID_RECORD_EXPRS = {
    CUSTOMERS: {
        "customer_id": "concat('C', id)",
        "first_name": "'Ada'",
        "last_name": "'Test'",
        "email": "'ada@bank.example'",
    },
    BRANCHES: {"branch_id": "concat('B', id)", "branch_type": "'Rural'"},
    ACCOUNTS: {
        "account_id": "concat('A', id)",
        "customer_id": "concat('C', id)",
        "branch_id": "'B0'",
        "account_type": "'Savings'",
        "account_status": "'Active'",
        "opening_date": "'2020-01-01'",
    },
    TRANSACTIONS: {
        "transaction_id": "concat('T', id)",
        "account_id": "concat('A', id % 10)",
        "transaction_type": "'Payment'",
        "transaction_channel": "'Mobile'",
        "transaction_status": "'Completed'",
        "amount": "'10'",
        "transaction_date": "'2024-06-01'",
        "transaction_timestamp": "'2024-06-01 12:00:00'",
    },
}


def make_raw_records(
    spark: SparkSession, feed: Feed, ids: range, **overrides: str
) -> DataFrame:
    """Build one record per ``id`` from valid defaults, with SQL ``overrides`` by column."""
    metadata = {"row_id": "id", "ingestion_date": "timestamp'2024-06-02 00:00:00Z'"}
    columns = [
        f"{sql} AS {name}"
        for name, sql in (metadata | VALID_RECORD_EXPRS[feed] | overrides).items()
    ]
    return spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(*columns)
