"""Data quality reports on raw records: duplicates, validation results, rule failures, root causes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.money import is_finite, sum_if
from tellerlake.operators import validation
from tellerlake.operators.joins import lookup
from tellerlake.operators.sieve import build_bloom_filter, sift
from tellerlake.operators.validation import REASON_COLUMN, IS_VALID_COLUMN
from tellerlake.plans import silver
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import ACCOUNTS, FEEDS, TRANSACTIONS, Feed
from tellerlake.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_in_small_tasks,
)

# Columns where a null makes a validation rule evaluate to null, sorted by name.
DECIDING_COLUMNS = {
    ACCOUNTS: ("account_status", "account_type"),
    TRANSACTIONS: ("transaction_channel", "transaction_status", "transaction_type"),
}


def union_feed_reports(
    report: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union the per-feed reports into one DataFrame with a leading ``feed`` column."""
    report_dfs = [
        report(feed).selectExpr(f"'{feed.name}' AS feed", "*") for feed in feeds
    ]
    return reduce(DataFrame.union, report_dfs)


def _concat_matching_names(names: Sequence[str], condition: str) -> Column:
    """Comma-join the column names that satisfy a SQL condition, where ``{0}`` is the name."""
    name_exprs = ", ".join(
        f"if({condition.format(name)}, '{name}', NULL)" for name in names
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def _count_records(bank: Bank, feed: Feed, *group_cols: str) -> DataFrame:
    """Union raw record counts with staged record counts by validation result and reason."""
    raw_counts = (
        bank.raw(feed)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("raw"), F.min("ingestion_date").alias("ingested_at"))
    )
    staged_counts = (
        bank.stage(feed)
        .groupBy(*group_cols, IS_VALID_COLUMN, REASON_COLUMN)
        .agg(F.count("*").alias("judged"))
    )
    return raw_counts.unionByName(staged_counts, allowMissingColumns=True)


def _outcome_counts() -> list[Column]:
    staged_count = F.col("judged")
    is_valid = F.col(IS_VALID_COLUMN)
    return [
        F.sum("raw").alias("raw_rows"),
        (F.sum("raw") - F.coalesce(F.sum(staged_count), F.lit(0))).alias(
            "duplicate_rows"
        ),
        sum_if(is_valid, staged_count).alias("valid_rows"),
        sum_if(~is_valid, staged_count).alias("quarantined_rows"),
        sum_if(is_valid.isNull(), staged_count).alias("undecided_rows"),
    ]


def reconcile_row_counts(bank: Bank) -> DataFrame:
    """Break down each feed's raw row count into duplicate, valid, quarantined and undecided."""
    return (
        union_feed_reports(lambda feed: _count_records(bank, feed))
        .groupBy("feed")
        .agg(*_outcome_counts())
    )


def summarize_file_outcomes(bank: Bank) -> DataFrame:
    """Return each source file's outcome counts, reject rate and most frequent reject reason."""
    reason_sort_key = F.when(
        F.col(REASON_COLUMN).isNotNull(), F.struct(-F.col("judged"), REASON_COLUMN)
    )
    file_stats = (
        union_feed_reports(lambda feed: _count_records(bank, feed, "file_name"))
        .groupBy("feed", "file_name")
        .agg(
            F.min("ingested_at").alias("first_ingested_at"),
            *_outcome_counts(),
            F.min(reason_sort_key).alias("top"),
        )
    )
    return file_stats.selectExpr(
        "* EXCEPT (top)",
        "quarantined_rows / raw_rows AS reject_rate",
        f"top.{REASON_COLUMN} AS top_reason",
    )


def summarize_rule_failures(bank: Bank) -> DataFrame:
    """Count the rows where each rule fails, is null, fails first, or is the only failure."""

    def count_rule_failures(feed: Feed) -> DataFrame:
        flags = [rule.flag for rule in feed.rules]
        rule_exprs = [
            f"""struct(
                '{flag}' AS rule_name,
                {priority} AS priority,
                count(*) AS checked_rows,
                count_if(NOT {flag}) AS failed_rows,
                count_if({flag} IS NULL) AS unknown_rows,
                count_if(first_false = {priority}) AS first_failure_rows,
                count_if(NOT {flag} AND obstacles = 1) AS only_failure_rows)"""
            for priority, flag in enumerate(flags, start=1)
        ]
        flags_df = bank.stage(feed).selectExpr(
            *flags,
            f"array_position(array({', '.join(flags)}), false) AS first_false",
            " + ".join(f"int({flag} IS NOT TRUE)" for flag in flags) + " AS obstacles",
        )
        counts_df = flags_df.selectExpr(f"array({', '.join(rule_exprs)}) AS rules")
        return counts_df.select(F.inline("rules"))

    return union_feed_reports(count_rule_failures)


def find_undecided_records(bank: Bank) -> DataFrame:
    """Return records that are neither valid nor quarantined, with the null columns responsible."""

    def select_undecided(feed: Feed) -> DataFrame:
        return validation.undecided(bank.stage(feed)).select(
            "row_id",
            F.col(feed.key).alias("record_key"),
            "file_name",
            _concat_matching_names(DECIDING_COLUMNS[feed], "{0} IS NULL").alias(
                "missing_columns"
            ),
        )

    return union_feed_reports(select_undecided, list(DECIDING_COLUMNS))


def find_dropped_duplicates(bank: Bank) -> DataFrame:
    """Return each dropped duplicate with the retained row's ID and the columns that differ."""

    def diff_duplicates(feed: Feed) -> DataFrame:
        # Shuffle only keys and row IDs until the duplicate keys are known.
        raw_df = bank.raw(feed).withColumn(
            "key", F.struct(feed.cleaned[feed.key].alias("value"))
        )
        kept_row_id = F.min_by("row_id", F.struct(*bank.order)).alias("kept_row_id")
        duplicate_keys = (
            raw_df.groupBy("key")
            .agg(kept_row_id, F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        duplicate_keys = materialize_in_small_tasks(duplicate_keys)
        bloom_filter = materialize(build_bloom_filter(duplicate_keys.select("key")))
        candidates_df, _ = sift(raw_df, [F.col("key")], bloom_filter)
        duplicates_df = materialize_in_small_tasks(
            silver.clean(
                feed,
                lookup(
                    candidates_df, duplicate_keys, ["key"], "inner", spread_by="row_id"
                ),
            ).select(
                "row_id",
                F.col("key.value").alias("record_key"),
                "kept_row_id",
                F.struct(*feed.columns).alias("record"),
            )
        )
        discard_materialized(duplicate_keys, bloom_filter)
        retained_df = duplicates_df.filter("row_id = kept_row_id").selectExpr(
            "kept_row_id", "record AS kept"
        )
        dropped_df = duplicates_df.filter("row_id != kept_row_id")
        changed_cols = _concat_matching_names(
            sorted(feed.columns), "record.{0} IS DISTINCT FROM kept.{0}"
        )
        return lookup(
            dropped_df, retained_df, ["kept_row_id"], spread_by="row_id"
        ).select(
            "row_id", "record_key", "kept_row_id", changed_cols.alias("changed_columns")
        )

    return union_feed_reports(diff_duplicates)


def find_root_causes(bank: Bank) -> DataFrame:
    """Trace transactions with no valid account to the root-cause customer, branch or account."""
    amount = F.col("amount")
    blocked_df = (
        bank.stage(TRANSACTIONS)
        .filter("NOT is_valid_account")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transactions"),
            sum_if(is_finite(amount) & (amount > 0), amount).alias("amount"),
        )
    )

    def build_root_struct(feed: Feed) -> Column:
        return F.struct(
            F.lit(feed.name).alias("root_feed"), F.col(feed.key).alias("root_key")
        )

    invalid_parents = [
        F.when(~F.col(flag), build_root_struct(parent))
        for flag, parent in ACCOUNTS.parents.items()
    ]
    root_causes_df = (
        blocked_df.join(bank.stage(ACCOUNTS), "account_id", "left")
        .withColumn("root", F.coalesce(*invalid_parents, build_root_struct(ACCOUNTS)))
        .groupBy("root.root_feed", "root.root_key")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.count("account_id").alias("account_count"),
            F.sum("amount").alias("blocked_amount"),
        )
    )
    reasons_df = union_feed_reports(
        lambda feed: bank.stage(feed)
        .filter(f"{IS_VALID_COLUMN} IS NOT TRUE")
        .selectExpr(feed.key, f"coalesce({REASON_COLUMN}, 'undecided')"),
        ACCOUNTS.with_ancestors,
    ).toDF("root_feed", "root_key", "root_reason")
    joined_df = reasons_df.join(root_causes_df, ["root_feed", "root_key"], "right")
    return joined_df.fillna({"root_reason": "missing"})
