"""The four headline KPIs. Amounts are aggregated without currency conversion.

Three KPIs are derived from one summary of at most 24 rows. Both the summary and the per-account
flows can be merged from partial aggregates, allowing incremental updates without rereading old rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.plans.terms import flow_totals

# The fact table columns that the KPIs read.
FACT_INPUTS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "transaction_month",
    "is_successful",
)


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by month of the year and success flag."""
    return fact.groupBy("transaction_month", "is_successful").agg(
        F.count("transaction_id").alias("ids"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("largest"),
        F.min("amount").alias("smallest"),
    )


def combined_summary(summaries: DataFrame) -> DataFrame:
    """Merge partial monthly summaries into one."""
    return summaries.groupBy("transaction_month", "is_successful").agg(
        *[F.sum(name).alias(name) for name in ("ids", "amounts", "total")],
        F.max("largest").alias("largest"),
        F.min("smallest").alias("smallest"),
    )


def _values() -> list[Column]:
    return [
        F.sum("total").alias("total_transaction_value"),
        F.try_divide(F.sum("total"), F.sum("amounts")).alias("avg_transaction_value"),
        F.max("largest").alias("max_transaction_value"),
        F.min("smallest").alias("min_transaction_value"),
    ]


def successful(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_successful") == 1)


def total_transaction_value(summary: DataFrame) -> DataFrame:
    """Return the sum, mean, max and min of successful amounts, or nulls if there are none."""
    return successful(summary).agg(*_values())


def total_transaction_count(summary: DataFrame) -> DataFrame:
    """Count the successful transactions with a non-null ID."""
    count = F.coalesce(F.sum("ids"), F.lit(0))
    return successful(summary).agg(count.alias("total_successful_transaction"))


def transaction_by_month(summary: DataFrame) -> DataFrame:
    """Aggregate count and value by month of the year, across all years and statuses."""
    count = F.sum("ids").alias("total_transaction")
    return summary.groupBy("transaction_month").agg(count, *_values())


def account_outflow_inflow(fact: DataFrame) -> DataFrame:
    """Sum inflows, outflows and transfers per account, across all statuses."""
    return fact.groupBy("account_id").agg(*flow_totals())


def combined_flows(flows: DataFrame) -> DataFrame:
    """Merge partial flow totals into one row per account."""
    totals = [F.sum(name).alias(name) for name in flows.columns if name != "account_id"]
    return flows.groupBy("account_id").agg(*totals)
