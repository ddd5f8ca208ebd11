"""Balances and interest, exact to the cent. The feeds have no opening balances; all start at 0."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.functions.money import (
    MONEY_TYPE,
    is_bookable,
    is_finite,
    sum_if,
    to_cents,
)
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.plans import terms
from tellerlake.sources.scratch import materialize, materialize_in_small_tasks

DAYS_PER_YEAR = 365
PERIODS_PER_TASK = 400_000


def get_postings(fact: DataFrame) -> DataFrame:
    """Return completed, bookable, non-transfer transactions with their ``signed_amount``."""
    decimal_amount = to_cents(F.col("amount"))
    signed_amount = F.when(
        terms.is_type(*terms.INFLOW_TYPES), decimal_amount
    ).otherwise(-decimal_amount)
    is_posting = terms.is_completed() & ~terms.is_type(*terms.TRANSFER_TYPES)
    return fact.filter(is_posting & is_bookable(F.col("amount"))).withColumn(
        "signed_amount", signed_amount
    )


def running_balances(fact: DataFrame) -> DataFrame:
    """Return each posting with its sequence number and running balance within the account."""
    order_by = ["transaction_date", "transaction_timestamp", "transaction_id"]
    return with_running_aggregates(
        materialize(
            get_postings(fact).select("account_id", *order_by, "signed_amount")
        ),
        ["account_id"],
        order_by,
        posting_number=RunningAggregate("sum", F.lit(1)),
        balance=RunningAggregate("sum", F.col("signed_amount")),
    ).select(
        "account_id",
        "posting_number",
        "transaction_id",
        "transaction_date",
        F.col("signed_amount").cast(MONEY_TYPE),
        F.col("balance").cast(MONEY_TYPE),
    )


def _build_ledger(
    fact: DataFrame, accounts: DataFrame, year: int, period: Column
) -> DataFrame:
    """Aggregate the year's postings by account and period, with each period's closing ``balance``.

    The first day of each month starts a period even without postings. All earlier history is
    collapsed into one period, so the window sorts at most 367 rows per account.
    """
    year_start = date(year, 1, 1)
    prior_year_end = date(year - 1, 12, 31)
    signed_amount = F.col("signed_amount")
    postings = get_postings(fact).filter(
        F.col("transaction_date") <= date(year, 12, 31)
    )
    period_postings = postings.select(
        "account_id",
        F.greatest(period, F.lit(prior_year_end)).alias("day"),
        "transaction_type",
        signed_amount,
    )
    agg_exprs = {
        "credits": sum_if(signed_amount > 0, signed_amount),
        "debits": sum_if(signed_amount < 0, -signed_amount),
        "interest": sum_if(terms.is_type("Interest Credit"), signed_amount),
        "posting_count": F.count(signed_amount),
    }
    period_totals = period_postings.groupBy("account_id", "day").agg(
        *[agg_exprs[name].alias(name) for name in agg_exprs]
    )
    known_accounts = accounts.filter("account_id IS NOT NULL").select(
        "account_id", "interest_rate", F.lit(True).alias("listed")
    )
    entries = materialize_in_small_tasks(
        period_totals.unionByName(known_accounts, allowMissingColumns=True)
    )

    # Each account explodes into 12 rows after the shuffle; Spark cannot infer that from shuffle size.
    month_starts = [date(year, month, 1) for month in range(1, 13)]
    period_starts = F.when(F.col("listed"), F.lit(month_starts)).otherwise(
        F.array("day")
    )
    num_periods = entries.select(F.sum(F.size(period_starts))).first()[0] or 0
    num_partitions = max(
        fact.sparkSession.sparkContext.defaultParallelism,
        num_periods // PERIODS_PER_TASK + 1,
    )
    running_window = Window.partitionBy("account_id").orderBy("day")
    return (
        entries.repartition(num_partitions, "account_id")
        .withColumn("day", F.explode(period_starts))
        .groupBy("account_id", "day")
        .agg(
            *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in agg_exprs],
            F.max("listed").alias("listed"),
            F.max("interest_rate").alias("interest_rate"),
        )
        .withColumn(
            "balance", F.sum(F.col("credits") - F.col("debits")).over(running_window)
        )
        .filter(F.col("day") >= year_start)
    )


def monthly_statements(fact: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Build twelve monthly statements per account, including months with no activity."""
    monthly_ledger = _build_ledger(
        fact, accounts, year, month_start(F.col("transaction_date"))
    )
    return monthly_ledger.filter("listed").selectExpr(
        "account_id",
        "day AS month_start",
        f"CAST(balance - credits + debits AS {MONEY_TYPE}) AS opening_balance",
        f"CAST(credits AS {MONEY_TYPE}) AS credits",
        f"CAST(debits AS {MONEY_TYPE}) AS debits",
        f"CAST(balance AS {MONEY_TYPE}) AS closing_balance",
        "posting_count",
    )


def interest_accruals(fact: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Compute monthly simple interest on positive end-of-day balances, alongside credited interest.

    Each balance is weighted by the number of days it was held, so days without postings need no rows.
    """
    rate = F.col("interest_rate")
    balance = F.col("balance")
    days_held = F.col("days_held")
    interest_bearing_accounts = accounts.filter(is_finite(rate) & (rate > 0))
    next_period_start = F.lead("day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    period_end = F.coalesce(next_period_start, F.lit(date(year + 1, 1, 1)))
    positive_balance_days = sum_if(balance > 0, balance * days_held).cast("double")
    return (
        _build_ledger(fact, interest_bearing_accounts, year, F.col("transaction_date"))
        .withColumn("days_held", F.datediff(period_end, "day"))
        .groupBy("account_id", month_start(F.col("day")).alias("month_start"))
        .agg(
            F.min(balance).cast(MONEY_TYPE).alias("min_balance"),
            (F.sum(balance * days_held).cast("double") / F.sum(days_held)).alias(
                "avg_daily_balance"
            ),
            (positive_balance_days * F.max(rate) / (100 * DAYS_PER_YEAR)).alias(
                "accrued_interest"
            ),
            F.sum("interest").cast(MONEY_TYPE).alias("credited_interest"),
            F.max("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )
