"""Risk signals that compare each transaction with other activity on the same account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.checks import is_true
from tellerlake.functions.dates import DAY, HOUR, to_micros, seconds_between
from tellerlake.functions.money import MONEY_TYPE, is_bookable, is_finite, to_cents
from tellerlake.operators.joins import find_hot_keys, lookup
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.plans import terms
from tellerlake.sources.scratch import materialize

TIME = "transaction_timestamp"
ID = "transaction_id"

# Velocity metric name -> (SQL expression to sum, window duration).
VELOCITY_WINDOWS = {
    "count_1h": ("1", HOUR),
    "count_24h": ("1", DAY),
    "failed_24h": ("failed", DAY),
    "completed_amount_24h": ("completed", DAY),
}


def find_double_charges(
    fact: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find payments repeating the same account, merchant, amount and currency within ``max_gap``."""
    partition_cols = ["account_id", "merchant_name", "amount", "currency"]
    payments_df = materialize(
        fact.filter(terms.is_merchant_payment()).select(*partition_cols, TIME, ID)
    )
    with_previous_df = with_running_aggregates(
        payments_df,
        partition_cols,
        [TIME, ID],
        previous=RunningAggregate("max", F.struct(TIME, ID), "before"),
    )
    return with_previous_df.select(
        ID,
        F.col("previous")[ID].alias("previous_transaction_id"),
        "account_id",
        "merchant_name",
        "amount",
        seconds_between(F.col("previous")[TIME], F.col(TIME)).alias("gap_seconds"),
    ).filter(F.col("gap_seconds") <= max_gap.total_seconds())


def match_retries(
    fact: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Match each failure to the next success within ``max_gap`` by account, type and amount."""
    partition_cols = ["account_id", "transaction_type", "amount"]
    # Successes sort before failures on timestamp ties, so a matched retry is strictly later.
    order_cols = [TIME, "failed", ID]
    attempts_df = materialize(
        fact.filter(terms.is_failed() | terms.is_completed())
        .withColumn("failed", terms.is_failed())
        .select(*partition_cols, *order_cols, "transaction_channel")
    )
    success = F.when(~F.col("failed"), F.struct(TIME, ID))
    seconds_to_retry = seconds_between(F.col(TIME), F.col("retry")[TIME])
    is_recovered = is_true(seconds_to_retry <= max_gap.total_seconds())
    return (
        with_running_aggregates(
            attempts_df,
            partition_cols,
            order_cols,
            retry=RunningAggregate("min", success, "after"),
        )
        .filter("failed")
        .select(
            ID,
            "account_id",
            "transaction_channel",
            "amount",
            is_recovered.alias("is_recovered"),
            F.when(is_recovered, F.col("retry")[ID]).alias("retry_transaction_id"),
            F.when(is_recovered, seconds_to_retry).alias("seconds_to_retry"),
        )
    )


def compute_velocity(fact: DataFrame) -> DataFrame:
    """Compute account activity over the 1-hour and 24-hour windows ending at each transaction.

    The prefix-sum and delta strategies both run in linear time, whereas a sliding frame would
    re-aggregate the window for every row. They produce the same totals; the delta strategy
    shuffles more rows but can split a hot account across partitions.
    """
    amount = F.col("amount")
    completed_amount = F.when(
        terms.is_completed() & is_bookable(amount), to_cents(amount)
    ).otherwise(0)
    activity_df = materialize(
        fact.select(
            ID,
            "account_id",
            F.unix_micros(TIME).alias("instant"),
            terms.is_failed().cast("int").alias("failed"),
            completed_amount.alias("completed"),
        )
    )
    is_hot = F.xxhash64("account_id").isin(
        list(find_hot_keys(activity_df, ["account_id"]))
    )
    totals_df = _rolling_totals_by_prefix_sum(activity_df.filter(~is_hot)).union(
        _rolling_totals_by_deltas(activity_df.filter(is_hot))
    )
    velocity_df = totals_df.withColumn(
        "completed_amount_24h", F.col("completed_amount_24h").cast(MONEY_TYPE)
    )
    return velocity_df.select(
        ID, "account_id", F.timestamp_micros("instant").alias(TIME), *VELOCITY_WINDOWS
    )


def _rolling_totals_by_prefix_sum(df: DataFrame) -> DataFrame:
    """Compute rolling totals as the prefix sum at the window end minus that at the window start."""
    window_prefix = (
        "PARTITION BY account_id ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    total_exprs = [
        f"sum({value}) OVER ({window_prefix} CURRENT ROW)"
        f" - coalesce(sum({value}) OVER ({window_prefix} {to_micros(duration)} PRECEDING), 0) AS {name}"
        for name, (value, duration) in VELOCITY_WINDOWS.items()
    ]
    return df.selectExpr(ID, "account_id", "instant", *total_exprs)


def _rolling_totals_by_deltas(df: DataFrame) -> DataFrame:
    """Compute rolling totals as running sums of delta events.

    Each row emits a positive delta at its timestamp, a negative delta when it expires from each
    window, and a probe event that sorts last at its timestamp to read the totals.
    """

    def build_expiry_event(age: timedelta) -> list[str]:
        negative_deltas = [
            f"-{value}" if duration == age else "NULL"
            for value, duration in VELOCITY_WINDOWS.values()
        ]
        return [f"instant + {to_micros(age)}", *negative_deltas]

    entry_event = ["instant", *(value for value, _ in VELOCITY_WINDOWS.values())]
    probe_event = ["instant", *("NULL" for _ in VELOCITY_WINDOWS)]
    events = [
        entry_event,
        build_expiry_event(HOUR),
        build_expiry_event(DAY),
        probe_event,
    ]
    stack_args = ", ".join(
        f"{step}, {', '.join(event)}" for step, event in enumerate(events, 1)
    )
    deltas_df = df.selectExpr(
        ID,
        "account_id",
        f"stack({len(events)}, {stack_args}) AS (step, instant, {', '.join(VELOCITY_WINDOWS)})",
    )
    running_sums = {
        name: RunningAggregate("sum", F.col(name)) for name in VELOCITY_WINDOWS
    }
    totals_df = with_running_aggregates(
        deltas_df, ["account_id"], ["instant", "step", ID], **running_sums
    )
    return totals_df.filter(F.col("step") == len(events)).select(
        ID, "account_id", "instant", *VELOCITY_WINDOWS
    )


def find_amount_outliers(
    fact: DataFrame, factor: float = 8, min_peers: int = 10
) -> DataFrame:
    """Find completed amounts over ``factor`` times the exact lower median of their peer group.

    A peer group consists of the transactions with the same account, type and currency.
    """
    peer_key = F.struct("account_id", "transaction_type", "currency").alias("peers")
    is_eligible = terms.is_completed() & is_finite(F.col("amount"))
    eligible_df = materialize(fact.filter(is_eligible).select(ID, peer_key, "amount"))
    ranked_df = with_running_aggregates(
        eligible_df.select("peers.*", "amount", ID),
        ["account_id", "transaction_type", "currency"],
        ["amount", ID],
        place=RunningAggregate("sum", F.lit(1)),
        peer_count=RunningAggregate("sum", F.lit(1), "whole"),
    )
    median_rows_df = ranked_df.filter(
        f"peer_count >= {min_peers} AND place = (peer_count + 1) div 2"
    )
    median_amount = F.col("amount").alias("median_amount")
    medians_df = materialize(
        median_rows_df.select(peer_key, median_amount, "peer_count")
    )
    return (
        lookup(eligible_df, medians_df, ["peers"], "inner", spread_by=ID)
        .filter(F.col("amount") > factor * F.col("median_amount"))
        .select(ID, "peers.*", "amount", "median_amount", "peer_count")
        .withColumn("times_median", F.try_divide("amount", "median_amount"))
    )


def join_account_state_as_of(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each transaction to the latest account version ingested at or before its time.

    Versions and transactions are unioned into one timeline to avoid join fan-out.
    """
    state_cols = ("account_status", "account_tier", "interest_rate")
    version_events = versions.selectExpr(
        "account_id",
        f"ingestion_date AS {TIME}",
        "false AS asks",
        "row_id",
        *state_cols,
    )
    transaction_events = fact.selectExpr("account_id", TIME, "true AS asks", ID)
    timeline_df = materialize(
        version_events.unionByName(transaction_events, allowMissingColumns=True)
    )
    version = F.when(~F.col("asks"), F.struct(TIME, "row_id", *state_cols))
    order_cols = [TIME, "asks", "row_id", ID]
    return (
        with_running_aggregates(
            timeline_df,
            ["account_id"],
            order_cols,
            known=RunningAggregate("max", version),
        )
        .filter("asks")
        .selectExpr(
            ID,
            "account_id",
            TIME,
            "known.row_id AS version_row_id",
            *[f"known.{name}" for name in state_cols],
        )
    )
