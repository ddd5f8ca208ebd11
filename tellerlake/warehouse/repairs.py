"""Repair jobs for data that normal runs do not reprocess. Run them only between completed runs."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import cache, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.names import working
from tellerlake.operators import validation
from tellerlake.operators.dedup import first_per_key
from tellerlake.operators.joins import null_safe_anti_join
from tellerlake.operators.validation import (
    QUARANTINED_AT_COLUMN,
    REASON_COLUMN,
    IS_VALID_COLUMN,
)
from tellerlake.plans import gold, silver
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import ACCOUNTS, FEEDS, TRANSACTIONS, Feed
from tellerlake.sources.scratch import materialize, tasks_sized_for
from tellerlake.sources.tables import LOAD_ID, SnapshotTable
from tellerlake.warehouse.layout import UNRELEASED
from tellerlake.warehouse.run import Run

OLD_REASON = "old_reason"
RELEASE_PREFIX = "release-"

_HELD_FOR = working("held_for")


def _revalidate_quarantined(
    run: Run, feed: Feed, parent_lookup: silver.ParentLookup
) -> DataFrame:
    """Return quarantined records that are valid as of the run, with their original failure reason."""
    quarantine = run.warehouse.quarantine(feed)
    quarantine.recover()
    quarantined_df = quarantine.stored().withColumnRenamed(REASON_COLUMN, _HELD_FOR)
    cleaned_df = quarantined_df.drop(
        *validation.validation_columns(feed.rules), QUARANTINED_AT_COLUMN
    )
    return validation.filter_valid(
        silver.validate_feed(feed, cleaned_df, parent_lookup, run.now), feed.rules
    )


def _exclude_already_released(run: Run, feed: Feed, valid_df: DataFrame) -> DataFrame:
    """Without the records that a release accepted before it was stopped midway."""
    released_df = (
        run.warehouse.accepted(feed)
        .stored()
        .filter(F.col(LOAD_ID).startswith(RELEASE_PREFIX))
    )
    return null_safe_anti_join(valid_df, released_df, [feed.key])


def release_quarantined(run: Run) -> DataFrame:
    """Move quarantined records that now pass validation to the silver tables and report them.

    Parent feeds are processed first, so releasing an account also unblocks its transactions. The
    next run loads the released records into gold.
    """
    warehouse = run.warehouse
    reports = []
    for feed in FEEDS:
        valid_df = _revalidate_quarantined(run, feed, warehouse.clean_keys)
        quarantine = warehouse.quarantine(feed)
        accepted_table = warehouse.accepted(feed)
        with tasks_sized_for(valid_df):
            released_df = materialize(valid_df)
            if load_ids := quarantine.partitions_of(released_df):
                records_df = released_df.drop(_HELD_FOR, LOAD_ID)
                accepted_table.append(
                    _exclude_already_released(run, feed, records_df),
                    f"{RELEASE_PREFIX}{uuid4().hex}",
                )
                run.upsert_clean(feed, records_df)
                quarantine.rewrite(
                    load_ids,
                    null_safe_anti_join(
                        quarantine.only(load_ids), released_df, [feed.key]
                    ),
                )
        key = F.col(feed.key).alias("record_key")
        reason = F.col(_HELD_FOR).alias(OLD_REASON)
        reports.append(
            released_df.select(F.lit(feed.name).alias("feed"), "row_id", key, reason)
        )
    return reduce(DataFrame.union, reports)


def reload_fact_dates(
    run: Run, start_date: date, end_date: date, loaded_at: datetime | None = None
) -> None:
    """Rebuild only the fact partitions from ``start_date`` to ``end_date``, inclusive.

    Rows come from silver, plus quarantined records that are now valid, such as those with a
    late-arriving parent. Releasing them later does not create duplicates in the fact table.
    """
    warehouse = run.warehouse
    # Load pending silver rows first, or the next run would add them to the fact table again.
    run.load_gold(TRANSACTIONS)

    @cache
    def get_valid_records(feed: Feed) -> DataFrame:
        """Return accepted and releasable records, limiting transactions to the date range."""
        date_filter = (
            F.col("transaction_date").between(start_date, end_date)
            if feed is TRANSACTIONS
            else "true"
        )
        valid_df = _revalidate_quarantined(
            run, feed, lambda parent: get_valid_records(parent).select(parent.key)
        )
        unreleased_df = materialize(
            _exclude_already_released(run, feed, valid_df.filter(date_filter))
        )
        accepted_df = warehouse.accepted(feed).read().filter(date_filter)
        return accepted_df.unionByName(
            unreleased_df.withColumn(UNRELEASED, F.lit(True)), allowMissingColumns=True
        )

    partition_dates = [
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    with tasks_sized_for(warehouse.accepted(TRANSACTIONS).stored()):
        enriched_df = gold.with_account_details(
            get_valid_records(TRANSACTIONS), get_valid_records(ACCOUNTS)
        )
        fact_df = gold.build_fact_transactions(
            enriched_df, loaded_at or run.now, [UNRELEASED]
        )
        warehouse.fact.rewrite(partition_dates, fact_df)


def recover_corrections(bank: Bank, output_dir: str) -> DataFrame:
    """For each key whose first record failed, find the earliest valid record and report both.

    Recovered parents count as valid, so a child rejected only because of its parent is recovered
    too. The cleaned records are written to ``<output_dir>/recovered_<feed>``.
    """
    recovered_by_feed: dict[Feed, DataFrame] = {}

    def get_parent_keys(parent: Feed) -> DataFrame:
        return bank.keys(parent).union(recovered_by_feed[parent].select(parent.key))

    for feed in FEEDS:
        rejected_df = (
            bank.stage(feed)
            .filter(~F.col(IS_VALID_COLUMN).eqNullSafe(True) & (F.col(feed.key) != ""))
            .selectExpr(
                feed.key,
                "row_id AS rejected_row_id",
                f"{REASON_COLUMN} AS {OLD_REASON}",
            )
        )
        valid_df = validation.filter_valid(
            bank.judged(feed, get_parent_keys), feed.rules
        )
        table = SnapshotTable(
            rejected_df.sparkSession, f"{output_dir}/recovered_{feed.name}"
        )
        table.replace(
            first_per_key(valid_df, [feed.key], bank.order).join(rejected_df, feed.key)
        )
        recovered_by_feed[feed] = table.read()

    reports = [
        recovered_df.selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.key} AS record_key",
            "rejected_row_id",
            "row_id AS recovered_row_id",
            OLD_REASON,
        )
        for feed, recovered_df in recovered_by_feed.items()
    ]
    return reduce(DataFrame.union, reports)
