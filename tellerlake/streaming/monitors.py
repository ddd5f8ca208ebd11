"""Monitors that incrementally maintain results from a stream of fact rows.

Each monitor has its own directory. ``follow`` processes all new rows and returns. ``read`` returns
the current result, which is independent of row order and batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import (
    to_micros,
    period_index,
    seconds_between,
    utc_date,
)
from tellerlake.operators.joins import lookup, skew_inner_join, null_safe_anti_join
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.plans import terms
from tellerlake.sources.scratch import staged
from tellerlake.sources.tables import LOAD_ID, AppendTable, PartitionedTable
from tellerlake.streaming.revisions import ChangelogTable
from tellerlake.streaming.runner import drain
from tellerlake.streaming.upsert import KeyedTable

TIME = "transaction_timestamp"
ID = "transaction_id"


@dataclass
class Monitor(ABC):
    spark: SparkSession
    path: str

    # The fact columns that the monitor reads.
    inputs = ()

    @abstractmethod
    def follow(self, fact: DataFrame) -> None: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @property
    def _progress(self) -> str:
        return f"{self.path}/progress"


class _AggregateMonitor(Monitor):
    """A streaming aggregate whose changed groups are upserted into a table."""

    keys = ()
    layout = {}

    @abstractmethod
    def aggregate(self, fact: DataFrame) -> DataFrame: ...

    def follow(self, fact: DataFrame) -> None:
        def upsert_batch(batch_df: DataFrame, _: str) -> None:
            # Evaluate the batch once: every action on a stateful batch updates the state again.
            with staged(self.spark, batch_df) as updated_groups:
                self._table().upsert(updated_groups)

        drain(self.aggregate(fact), self._progress, upsert_batch, "update")

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        # A group's count increases monotonically, so it serves as the upsert sequence column.
        folder = f"{self.path}/totals"
        sequence = ["transaction_count"]
        return KeyedTable(self.spark, folder, self.keys, sequence, **self.layout)


class AccountFlows(_AggregateMonitor):
    """Inflow, outflow and transfer totals per account."""

    inputs = ("account_id", "transaction_type", "amount", TIME)
    keys = ("account_id",)

    def aggregate(self, fact: DataFrame) -> DataFrame:
        return fact.groupBy("account_id").agg(
            *terms.flow_totals(),
            F.count("*").alias("transaction_count"),
            F.max(TIME).alias("last_transaction_at"),
        )


class ChannelWindows(_AggregateMonitor):
    """Volume and failures per channel in one-hour windows that slide every 15 minutes."""

    inputs = ("transaction_channel", "transaction_status", "amount", TIME)
    keys = ("window_start", "transaction_channel")
    layout = {"partition_by": "day", "omit": ["day"], "keys_move": False}

    def aggregate(self, fact: DataFrame) -> DataFrame:
        windows = fact.groupBy(
            F.window(TIME, "1 hour", "15 minutes"), "transaction_channel"
        )
        totals = windows.agg(*terms.activity_totals()).selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "transaction_channel",
            "transaction_count",
            "failed_count",
            "failed_count / transaction_count AS failure_rate",
            "completed_value",
        )
        return totals.withColumn("day", utc_date(F.col("window_start")))


@dataclass
class AccountSessions(Monitor):
    """Sessions of customer-initiated transactions, split by inactivity longer than ``gap``.

    Spark's session window requires a watermark and processes each account in a single task.
    Instead, new rows are pre-aggregated into time buckets of length ``gap``, which cannot span two
    sessions. The buckets are then merged with nearby stored sessions, so the sort size per account
    is bounded by the time range rather than the transaction count.
    """

    gap: timedelta = timedelta(minutes=30)

    inputs = ("account_id", "transaction_channel", "transaction_status", "amount", TIME)

    def follow(self, fact: DataFrame) -> None:
        drain(fact.filter(terms.is_customer_initiated()), self._progress, self._extend)

    def read(self) -> DataFrame:
        return self._sessions().read()

    def _sessions(self) -> ChangelogTable:
        return ChangelogTable(
            self.spark, f"{self.path}/sessions", order_by="session_end"
        )

    def _extend(self, batch_df: DataFrame, load: str) -> None:
        bucket = period_index(F.col(TIME), self.gap).alias("cell")
        bucket_totals = batch_df.groupBy("account_id", bucket).agg(
            *_session_bounds(TIME, TIME), *terms.activity_totals()
        )
        with staged(self.spark, bucket_totals.drop("cell")) as buckets:
            is_recent = F.col("session_end") >= _min_timestamp_literal(
                buckets, "session_start", self.gap
            )
            nearby = self._sessions().before(
                load, lambda df: self._near(df.filter(is_recent), buckets)
            )
            intervals = buckets if nearby is None else buckets.unionByName(nearby)
            self._sessions().revise(load, nearby, self._merged(intervals))

    def _is_pause(self, earlier: Column, later: Column) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier) > to_micros(self.gap)

    def _near(self, sessions: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return the sessions within ``gap`` of the time range of their account's new rows."""
        time_ranges = (
            buckets.groupBy("account_id")
            .agg(*_session_bounds())
            .toDF("account_id", "since", "until")
        )
        too_early = self._is_pause(F.col("session_end"), F.col("since"))
        too_late = self._is_pause(F.col("until"), F.col("session_start"))
        joined = lookup(
            sessions, time_ranges, ["account_id"], "inner", spread_by="session_start"
        )
        return joined.filter(~too_early & ~too_late).drop("since", "until")

    def _merged(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("account_id").orderBy(
            "session_start", "session_end"
        )
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        measures = ("transaction_count", "failed_count", "completed_value")
        return (
            intervals.withColumn(
                "opens", self._is_pause(previous_end, F.col("session_start"))
            )
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy("account_id", "session")
            .agg(*_session_bounds(), *[F.sum(name).alias(name) for name in measures])
            .drop("session")
        )


def _min_timestamp_literal(
    df: DataFrame, column: str, lookback: timedelta = timedelta()
) -> Column:
    """Return the minimum timestamp minus ``lookback`` as a literal, to enable data skipping."""
    min_micros = df.agg(F.min(F.unix_micros(column))).first()[0]
    return F.timestamp_micros(F.lit(min_micros).cast("long") - to_micros(lookback))


def _session_bounds(
    start: str = "session_start", end: str = "session_end"
) -> list[Column]:
    return [F.min(start).alias("session_start"), F.max(end).alias("session_end")]


@dataclass
class FailureStreaks(Monitor):
    """Alerts for streaks of ``least`` or more consecutive failures on an account.

    Streaks of every length are stored, each with the timestamp of the row that closed it. A load
    reprocesses an account from its earliest new row, carrying over the streak open at that time.
    Lateness is unbounded, so all outcomes are retained, but earlier periods are pruned on read.
    """

    least: int = 3

    inputs = ("account_id", "transaction_status", TIME, ID)
    period = timedelta(days=28)

    def follow(self, fact: DataFrame) -> None:
        period = period_index(F.col(TIME), self.period).alias("period")
        outcomes = fact.select(
            "account_id", TIME, ID, terms.is_failed().alias("failed"), period
        )
        drain(outcomes, self._progress, self._revise)

    def read(self) -> DataFrame:
        alerts = self._runs().read().filter(F.col("failure_count") >= self.least)
        return alerts.withColumn("is_open", F.isnull("closed_at")).drop("closed_at")

    def _runs(self) -> ChangelogTable:
        return ChangelogTable(self.spark, f"{self.path}/runs", order_by="closed_at")

    def _revise(self, batch_df: DataFrame, load: str) -> None:
        outcomes = PartitionedTable(self.spark, f"{self.path}/outcomes", "period")
        outcomes.add(batch_df, load, [ID])
        min_timestamps = batch_df.groupBy("account_id").agg(F.min(TIME).alias("since"))
        with ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(staged(self.spark, df))

            cutoffs = stage(min_timestamps)
            affected_streaks = self._runs().before(
                load, partial(self._touched, cutoffs)
            )
            if affected_streaks is None:
                segments = self._pieces(outcomes.read())
            else:
                affected_streaks = stage(affected_streaks)
                segments = stage(self._taken_up(outcomes, cutoffs, affected_streaks))
            self._runs().revise(load, affected_streaks, self._streaks(segments))

    def _touched(self, cutoffs: DataFrame, streaks: DataFrame) -> DataFrame:
        """Return the streaks that had not closed before their account's earliest new row."""
        closed_at = F.col("closed_at")
        recent = streaks.filter(
            closed_at.isNull() | (closed_at >= _min_timestamp_literal(cutoffs, "since"))
        )
        joined = lookup(
            recent, cutoffs, ["account_id"], "inner", spread_by="first_transaction_id"
        )
        return joined.filter(closed_at.isNull() | (closed_at >= F.col("since"))).drop(
            "since"
        )

    def _taken_up(
        self, outcomes: PartitionedTable, cutoffs: DataFrame, streaks: DataFrame
    ) -> DataFrame:
        """Return affected streaks that ended before the new rows, plus all later outcomes."""
        streaks = lookup(
            streaks, cutoffs, ["account_id"], "inner", spread_by="first_transaction_id"
        )
        carried_over = streaks.filter("ended_at < since")
        stale = streaks.filter("ended_at >= since")
        restarts = (
            cutoffs.selectExpr(
                "account_id", f"since AS {TIME}", f"string(NULL) AS {ID}"
            )
            .union(stale.select("account_id", "started_at", "first_transaction_id"))
            .groupBy("account_id")
            .agg(F.min(F.struct(TIME, ID)).alias("restart"))
        )
        min_period = restarts.agg(
            period_index(F.min(f"restart.{TIME}"), self.period)
        ).first()[0]
        periods = (
            []
            if min_period is None
            else [p for p in outcomes.partitions() if int(p) >= min_period]
        )
        recent = lookup(
            outcomes.only(periods), restarts, ["account_id"], "inner", spread_by=ID
        )
        replayed = self._pieces(recent.filter(F.struct(TIME, ID) >= F.col("restart")))
        return replayed.union(carried_over.select(replayed.columns))

    def _pieces(self, outcomes: DataFrame) -> DataFrame:
        """Convert each outcome to a streak segment with a failure count of 1 or 0."""
        return outcomes.selectExpr(
            "account_id",
            f"{ID} AS first_transaction_id",
            f"{TIME} AS started_at",
            f"{TIME} AS ended_at",
            "bigint(failed) AS failure_count",
        )

    def _streaks(self, segments: DataFrame) -> DataFrame:
        """Group segments into streaks (gaps and islands).

        A streak's failures and its closing row share the same count of preceding non-failures.
        """
        is_failure = F.col("failure_count") > 0
        prior_non_failures = RunningAggregate("sum", F.when(~is_failure, 1), "before")
        order_by = ["started_at", "first_transaction_id"]
        return (
            with_running_aggregates(
                segments, ["account_id"], order_by, others=prior_non_failures
            )
            .groupBy("account_id", "others")
            .agg(
                F.min(F.struct(*order_by))["first_transaction_id"].alias(
                    "first_transaction_id"
                ),
                F.min("started_at").alias("started_at"),
                F.max(F.when(is_failure, F.col("ended_at"))).alias("ended_at"),
                F.sum("failure_count").alias("failure_count"),
                F.max(F.when(~is_failure, F.col("ended_at"))).alias("closed_at"),
            )
            .filter(is_failure)
            .drop("others")
        )


@dataclass
class ReversalMatches(Monitor):
    """Reversals matched to their original completed transactions, regardless of arrival order.

    An original has the reversal's account and reference number and precedes it by at most
    ``within``. Matches are never retracted, so each load only appends its new pairs. Both sides are
    partitioned into periods of length ``within``; a load reads only its own and adjacent periods.
    """

    within: timedelta = timedelta(days=7)

    inputs = (
        "account_id",
        "reference_number",
        "transaction_status",
        "amount",
        TIME,
        ID,
    )
    shown = ("account_id", "reference_number", "amount")

    def follow(self, fact: DataFrame) -> None:
        is_reversible = terms.is_completed() & (F.col("reference_number") != "")
        candidates = fact.filter(terms.is_reversed() | is_reversible).select(
            *self.inputs
        )
        period = period_index(F.col(TIME), self.within)
        drain(candidates.withColumn("period", period), self._progress, self._match)

    def read(self) -> DataFrame:
        pairs = self._matches().read()
        reversals = (
            self._sides()
            .read()
            .filter(terms.is_reversed())
            .selectExpr(f"{ID} AS reversal_id", *self.shown, "false AS is_matched")
        )
        unmatched = null_safe_anti_join(
            reversals, pairs.select("reversal_id").distinct(), ["reversal_id"]
        )
        return pairs.unionByName(unmatched, allowMissingColumns=True)

    def _sides(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.path}/sides", "period")

    def _matches(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/pairs")

    def _match(self, batch_df: DataFrame, load: str) -> None:
        candidates = self._sides()
        candidates.add(batch_df.withColumn(LOAD_ID, F.lit(load)), load, [ID])
        nearby = candidates.only(
            {
                str(int(p) + offset)
                for p in candidates.last_added()
                for offset in (-1, 0, 1)
            }
        )
        new = nearby.filter(F.col(LOAD_ID) == load)
        earlier = nearby.filter(F.col(LOAD_ID) != load)
        self._matches().append(
            self._pairs(nearby, new).union(self._pairs(new, earlier)), load
        )

    def _pairs(
        self, original_candidates: DataFrame, reversal_candidates: DataFrame
    ) -> DataFrame:
        """Join within the same or adjacent periods to limit fan-out on reused reference numbers."""
        join_keys = ["account_id", "reference_number", "period"]
        period = F.col("period")
        originals = original_candidates.filter(terms.is_completed()).selectExpr(
            *join_keys, f"{ID} AS original_id", f"{TIME} AS made_at"
        )
        reversals = (
            reversal_candidates.filter(
                terms.is_reversed() & (F.col("reference_number") != "")
            )
            .withColumn("period", F.explode(F.array(period - 1, period)))
            .selectExpr(
                *join_keys, f"{ID} AS reversal_id", f"{TIME} AS reversed_at", "amount"
            )
        )
        delay_seconds = seconds_between(F.col("made_at"), F.col("reversed_at"))
        return (
            skew_inner_join(
                originals,
                reversals,
                join_keys,
                spread_by=("original_id", "reversal_id"),
            )
            .filter(delay_seconds.between(0, self.within.total_seconds()))
            .withColumns(
                {"is_matched": F.lit(True), "seconds_to_reversal": delay_seconds}
            )
            .select(
                "reversal_id",
                "original_id",
                *self.shown,
                "is_matched",
                "seconds_to_reversal",
            )
        )
