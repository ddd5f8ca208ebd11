"""An incremental pipeline run. Each step processes only the data added since it last completed."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import (
    fits_broadcast,
    estimate_input_bytes,
    exceeds_broadcast_limit,
    null_safe_anti_join,
)
from tellerlake.operators.sieve import build_bloom_filter, sift
from tellerlake.operators.validation import (
    QUARANTINED_AT_COLUMN,
    IS_VALID_COLUMN,
    validation_columns,
)
from tellerlake.plans import gold, silver
from tellerlake.plans.feeds import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.session import TASK_BYTES, in_background, run_concurrently
from tellerlake.sources.landing import CSV_GLOBS, LANDING_ORDER, LandingFolder
from tellerlake.sources.scratch import staged
from tellerlake.sources.tables import LOAD_ID
from tellerlake.streaming.dedup import encode_seen_key
from tellerlake.streaming.fanout import Route, fan_out
from tellerlake.streaming.runner import drain
from tellerlake.streaming.upsert import KeyedTable
from tellerlake.warehouse.layout import UNRELEASED, Warehouse
from tellerlake.warehouse.refresh import refresh_kpis


@dataclass(frozen=True)
class Run:
    """A pipeline run against a warehouse at time ``now``, by a caller who belongs to ``groups``.

    With ``strict``, an unparseable date or number fails the run instead of becoming null. Only
    landing files that match one of the glob ``patterns`` are read. Concurrent runs against the
    same warehouse are not supported.
    """

    warehouse: Warehouse
    now: datetime
    groups: Collection[str] = ()
    strict: bool = False
    patterns: Sequence[str] = CSV_GLOBS

    def from_landing(self, landing: str, escaped_names: bool = False) -> None:
        """Run the scheduled job: process new files in ``<landing>/<feed>`` through to the KPIs."""
        self.ingest(landing, FEEDS, escaped_names)
        self.load(self._bronze_streams(), LANDING_ORDER)
        refresh_kpis(self.warehouse)
        self.warehouse.note_run(self.now)
        self.warehouse.publish()

    def full_refresh(self, raw_streams: Mapping[Feed, DataFrame] | None = None) -> None:
        """Rebuild silver and gold from streams of all raw records, by default the bronze tables.

        Readers continue to see the old tables until the new ones are complete.
        """
        rebuild_run = replace(self, warehouse=self.warehouse.next_generation())
        rebuild_run.load(
            raw_streams or self._bronze_streams(),
            ARRIVAL_ORDER if raw_streams else LANDING_ORDER,
        )
        refresh_kpis(rebuild_run.warehouse)
        rebuild_run.warehouse.note_run(self.now)
        self.warehouse.publish()

    def ingest(
        self, landing: str, feeds: Sequence[Feed], escaped_names: bool = False
    ) -> None:
        """Append new files to the feeds' bronze tables."""
        folders = [self.landing_folder(landing, feed, escaped_names) for feed in feeds]
        run_concurrently(
            self.warehouse.spark,
            [partial(folder.ingest, self.now) for folder in folders],
        )

    def landing_folder(
        self, landing: str, feed: Feed, escaped_names: bool = False
    ) -> LandingFolder:
        path = f"{landing}/{feed.name}"
        table = self.warehouse.bronze(feed)
        reserved_columns = [*validation_columns(feed.rules), QUARANTINED_AT_COLUMN]
        return LandingFolder(
            path, table, feed.columns, reserved_columns, escaped_names, self.patterns
        )

    def set_aside_malformed(
        self, landing: str, escaped_names: bool = False
    ) -> DataFrame:
        """Store new records with the wrong field count and return all malformed records to date."""
        warehouse = self.warehouse

        def capture_malformed(feed: Feed) -> DataFrame:
            folder = self.landing_folder(landing, feed, escaped_names)
            folder.set_aside_malformed(warehouse.malformed(feed))
            return (
                warehouse.malformed(feed)
                .read()
                .select(F.lit(feed.name).alias("feed"), "*")
            )

        malformed_dfs = run_concurrently(
            warehouse.spark, [partial(capture_malformed, feed) for feed in FEEDS]
        )
        return reduce(DataFrame.union, malformed_dfs)

    def load(
        self,
        raw_streams: Mapping[Feed, DataFrame],
        order_by: Sequence[str] = ARRIVAL_ORDER,
        to_gold: Collection[Feed] = FEEDS,
    ) -> None:
        """Load raw streams into silver, parents first, then load the ``to_gold`` feeds into gold.

        All feeds start concurrently. A child feed waits for its parents only at foreign key checks.
        """
        silver_futures: dict[Feed, Future] = {}

        def load_gold_when_ready(feed: Feed) -> None:
            # The fact load reads accounts, so wait for them even if no transaction batch did.
            for dependency in filter(silver_futures.get, feed.with_ancestors):
                silver_futures[dependency].result()
            self.load_gold(feed)

        with in_background(self.warehouse.spark) as submit:
            for feed in (feed for feed in FEEDS if feed in raw_streams):
                parent_futures = [
                    silver_futures[parent]
                    for parent in feed.parents.values()
                    if parent in raw_streams
                ]
                silver_futures[feed] = submit(
                    self.load_silver, feed, raw_streams[feed], order_by, parent_futures
                )
            for feed in (feed for feed in silver_futures if feed in to_gold):
                submit(load_gold_when_ready, feed)

    def load_silver(
        self,
        feed: Feed,
        raw_stream: DataFrame,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        parent_futures: Collection[Future] = (),
    ) -> None:
        """Deduplicate the stream and validate the first record of each new key once, against the
        parents that are valid after ``parent_futures`` complete.

        Large batches are first checked on their key columns alone. Full records are then shuffled
        only if they may have a duplicate key or a missing parent.
        """
        warehouse = self.warehouse
        seen_keys = warehouse.seen_keys(feed)
        accepted_table = warehouse.accepted(feed)
        is_valid = F.col(IS_VALID_COLUMN)
        routes = [
            Route(
                is_valid,
                accepted_table,
                omit=[*validation_columns(feed.rules), QUARANTINED_AT_COLUMN],
            ),
            Route(~is_valid, warehouse.quarantine(feed)),
            Route(
                is_valid.isNull(),
                warehouse.undecided(feed),
                omit=[QUARANTINED_AT_COLUMN],
            ),
        ]

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            cleaned_df = silver.clean(
                feed, silver.add_missing_columns(feed, batch_df), self.strict
            )
            is_large_batch = estimate_input_bytes(batch_df) > TASK_BYTES

            def deduplicate_and_validate(df: DataFrame) -> DataFrame:
                deduplicated_df = seen_keys.first_unseen(
                    df, feed.key, order_by, load_id
                )
                return silver.validate_feed(
                    feed,
                    deduplicated_df,
                    parent_keys.get,
                    self.now,
                    {feed: df},
                    large_parents,
                )

            def write_to_routes(validated_df: DataFrame) -> None:
                timestamped_df = validated_df.withColumn(
                    QUARANTINED_AT_COLUMN, F.lit(self.now)
                )
                fan_out(timestamped_df, routes, load_id, f"{accepted_table.path}/stage")

            def write_with_bloom_filter() -> None:
                duplicate_keys_df = seen_keys.contested(cleaned_df, feed.key, load_id)
                missing_parent_keys = silver.find_missing_parent_keys(
                    feed, cleaned_df, parent_keys.get
                )
                key_columns = [
                    encode_seen_key(feed.key),
                    *(F.col(parent.key) for parent in parent_keys),
                ]
                with staged(
                    warehouse.spark,
                    build_bloom_filter(duplicate_keys_df, *missing_parent_keys),
                ) as bloom_filter:
                    candidates_df, unmatched_df = sift(
                        cleaned_df, key_columns, bloom_filter
                    )
                    fast_path_df = silver.validate_with_known_parents(
                        feed, unmatched_df, self.now
                    )
                    write_to_routes(
                        deduplicate_and_validate(candidates_df).unionByName(
                            fast_path_df
                        )
                    )

            try:
                # Cache to avoid rescanning the files when checking for seen keys or parent key skew.
                if is_large_batch or seen_keys.any():
                    cleaned_df.persist().count()
                for parent_future in parent_futures:
                    parent_future.result()
                parent_keys = {
                    parent: warehouse.clean_keys(parent)
                    for parent in feed.parents.values()
                }
                large_parents = [
                    parent
                    for parent, keys_df in parent_keys.items()
                    if exceeds_broadcast_limit(keys_df)
                ]
                needs_shuffle = large_parents or not all(
                    map(fits_broadcast, parent_keys.values())
                )
                if needs_shuffle and not cleaned_df.is_cached:
                    cleaned_df.persist()
                if is_large_batch:
                    write_with_bloom_filter()
                else:
                    write_to_routes(deduplicate_and_validate(cleaned_df))
            finally:
                cleaned_df.unpersist()

            valid_df, *other_dfs = [route.table.only_load(load_id) for route in routes]
            keys_df = reduce(
                DataFrame.union, [df.select(feed.key) for df in (valid_df, *other_dfs)]
            )
            record_seen_keys = partial(seen_keys.record, keys_df, feed.key, load_id)
            run_concurrently(
                warehouse.spark,
                [record_seen_keys, partial(self.upsert_clean, feed, valid_df)],
            )

        drain(raw_stream, f"{accepted_table.path}/progress", process_batch)

    def upsert_clean(self, feed: Feed, accepted_df: DataFrame) -> None:
        """Upsert accepted records into the feed's silver table if it is a ``KeyedTable``."""
        if isinstance(table := self.warehouse.clean(feed), KeyedTable):
            table.upsert(accepted_df)

    def load_gold(self, feed: Feed) -> None:
        """Append a feed's newly accepted records to its dimension or fact table."""
        warehouse = self.warehouse
        table = warehouse.fact if feed is TRANSACTIONS else warehouse.dimension(feed)

        def append_fact_batch(batch_df: DataFrame, load_id: str) -> None:
            batch_df = batch_df.select(*feed.columns)
            if (
                reloaded_partitions := table.rewritten_partitions()
            ) and UNRELEASED in table.schema().names:
                batch_df = null_safe_anti_join(
                    batch_df,
                    table.only(reloaded_partitions).filter(UNRELEASED),
                    [feed.key],
                )
            enriched_df = gold.with_account_details(
                batch_df, warehouse.clean(ACCOUNTS).read()
            )
            # Rebalance before adding the derived columns to keep them out of the shuffle.
            rebalanced_df = enriched_df.hint("rebalance", table.partition_by)
            fact_df = gold.build_fact_transactions(rebalanced_df, self.now).withColumn(
                LOAD_ID, F.lit(load_id)
            )
            table.add(fact_df, load_id, [feed.key], placed_like=batch_df, balance=False)

        def append_dimension_batch(batch_df: DataFrame, load_id: str) -> None:
            builders = {
                CUSTOMERS: partial(gold.dim_customer, groups=self.groups),
                BRANCHES: gold.dim_branch,
                ACCOUNTS: gold.dim_account,
            }
            table.append(builders[feed](batch_df, self.now), load_id)

        process_batch = (
            append_fact_batch if feed is TRANSACTIONS else append_dimension_batch
        )
        drain(
            warehouse.accepted(feed).stream(), f"{table.path}/progress", process_batch
        )
        if not table.exists():
            process_batch(warehouse.accepted(feed).read().limit(0), "empty")

    def _bronze_streams(self) -> dict[Feed, DataFrame]:
        return {feed: self.warehouse.bronze(feed).stream() for feed in FEEDS}
