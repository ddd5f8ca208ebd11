"""Helpers for building small test inputs. All people, accounts and payments are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.plans import gold
from tellerlake.sources.extract import YEAR_END
from tellerlake.sources.scratch import materialize

NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)

DEFAULT_PAYMENT = {
    "account_id": "A1",
    "customer_id": "C1",
    "branch_id": "B1",
    "account_type": "Savings",
    "transaction_type": "Payment",
    "transaction_channel": "Mobile",
    "transaction_status": "Completed",
    "merchant_name": "Shop",
    "merchant_category": "Grocery",
    "reference_number": None,
    "currency": "INR",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def after(seconds: float, status: str = "Completed", **values) -> dict:
    """Return column overrides for a transaction that occurs ``seconds`` after ``NOON``."""
    timestamp = NOON + timedelta(seconds=seconds)
    return {"transaction_timestamp": timestamp, "transaction_status": status} | values


def make_fact(spark: SparkSession, row_overrides: Iterable[Mapping]) -> DataFrame:
    """Build a materialized fact table by applying each row's overrides to the default payment."""
    rows = []
    for index, overrides in enumerate(row_overrides):
        timestamp = overrides.get("transaction_timestamp", NOON)
        time_fields = {
            "transaction_date": timestamp.date(),
            "transaction_timestamp": timestamp,
        }
        defaults = (
            DEFAULT_PAYMENT
            | {"transaction_id": f"T{index}", "amount": 10.0}
            | time_fields
        )
        rows.append(tuple((defaults | overrides).values()))
    string_fields = ", ".join(
        f"{name} string" for name in (*DEFAULT_PAYMENT, "transaction_id")
    )
    schema = f"{string_fields}, amount double, transaction_date date, transaction_timestamp timestamp"
    return materialize(
        gold.build_fact_transactions(make_df(spark, schema, rows), YEAR_END)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
