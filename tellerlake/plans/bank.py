"""Lazy batch plans for the banking model over the full raw history."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.dates import to_utc_date
from tellerlake.operators import validation
from tellerlake.operators.dedup import first_per_key
from tellerlake.plans import gold, silver
from tellerlake.plans.feeds import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    BRANCHES,
    CUSTOMERS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.sources.extract import PROVENANCE_COLUMNS, YEAR_END, read_raw_columns


class Bank:
    """Builds the tables that one run over the full raw history would publish, without writing them.

    ``order`` lists the sort columns that determine the first record per key during deduplication.
    """

    def __init__(
        self,
        raw: Callable[[Feed], DataFrame],
        now: datetime,
        order: Sequence[str] = ARRIVAL_ORDER,
    ):
        self.raw = cache(lambda feed: silver.add_missing_columns(feed, raw(feed)))
        self.now = now
        self.today = to_utc_date(now)
        self.order = order
        self._stages: dict[Feed, DataFrame] = {}

    @classmethod
    def from_extract(
        cls, spark: SparkSession, data_dir: str, now: datetime = YEAR_END
    ) -> Bank:
        return cls(
            lambda feed: read_raw_columns(spark, data_dir, feed.name, feed.columns), now
        )

    def cleaned(self, feed: Feed) -> DataFrame:
        """Return all raw records with their values cleaned."""
        return silver.clean(feed, self.raw(feed))

    def judged(
        self, feed: Feed, parent_lookup: silver.ParentLookup | None = None
    ) -> DataFrame:
        """Clean and validate all raw records, including duplicates."""
        return self._judge(feed, self.cleaned(feed), parent_lookup or self.keys)

    def valid_versions(self, feed: Feed) -> DataFrame:
        """Return all records that pass validation, including duplicates."""
        return validation.filter_valid(self.judged(feed), feed.rules)

    def stage(self, feed: Feed) -> DataFrame:
        """Return the first record per key, cleaned and validated."""
        if feed not in self._stages:
            self._stages[feed] = self._stage(feed, self.keys)
        return self._stages[feed]

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the valid deduplicated records, including their provenance columns."""
        return validation.filter_valid(self.stage(feed), feed.rules)

    def clean(self, feed: Feed) -> DataFrame:
        return self.accepted(feed).drop(*PROVENANCE_COLUMNS, *feed.unpublished)

    def keys(self, feed: Feed, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Return the keys of the clean table, plus any ``extra_cols`` for child rows to inherit."""
        return (
            self.stage(feed)
            .filter(validation.IS_VALID_COLUMN)
            .selectExpr(feed.key, *extra_cols)
        )

    def quarantine(self, feed: Feed) -> DataFrame:
        return validation.rejected(self.stage(feed), self.now)

    def dim_customer(self, groups: Collection[str] = ()) -> DataFrame:
        return gold.dim_customer(self.clean(CUSTOMERS), self.now, groups)

    def dim_branch(self) -> DataFrame:
        return gold.dim_branch(self.clean(BRANCHES), self.now)

    def dim_account(self) -> DataFrame:
        return gold.dim_account(self.clean(ACCOUNTS), self.now)

    def fact(self, keep: Sequence[str] = ()) -> DataFrame:
        """Build the fact table. One join both validates the account key and adds its attributes."""
        stage = self._stage(
            TRANSACTIONS, lambda parent: self.keys(parent, gold.ACCOUNT_DETAILS)
        )
        return gold.build_fact_transactions(
            stage.filter(validation.IS_VALID_COLUMN), self.now, keep
        )

    def _stage(self, feed: Feed, parent_lookup: silver.ParentLookup) -> DataFrame:
        # Clean before deduplicating: typed values are smaller to shuffle, and filters cannot be
        # pushed down past the deduplication, where they would parse every value a second time.
        deduplicated_df = first_per_key(self.cleaned(feed), [feed.key], self.order)
        return self._judge(feed, deduplicated_df, parent_lookup)

    def _judge(
        self, feed: Feed, cleaned_df: DataFrame, parent_lookup: silver.ParentLookup
    ) -> DataFrame:
        raw_by_feed = {
            source: self.raw(source) for source in (feed, *feed.parents.values())
        }
        return silver.validate_feed(
            feed, cleaned_df, parent_lookup, self.now, raw_by_feed
        )
