"""Value-level data quality checks for raw and published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.checks import is_true
from tellerlake.functions.dates import utc_date
from tellerlake.functions.money import sum_if
from tellerlake.functions.parsing import is_unparseable
from tellerlake.operators.joins import lookup
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import FEEDS, Feed
from tellerlake.quality.outcomes import union_feed_reports
from tellerlake.sources.scratch import materialize_in_small_tasks


def find_unparseable_values(bank: Bank) -> DataFrame:
    """Return raw dates, timestamps and numbers that are parsed to null during cleaning."""

    def select_unparseable(feed: Feed) -> DataFrame:
        parse_failures = [
            F.when(
                is_unparseable(F.col(name), feed.cleaned[name]),
                F.expr(f"struct('{name}' AS column_name, {name} AS raw_value)"),
            )
            for name in feed.typed_columns
        ]
        exploded_df = bank.raw(feed).select(
            "row_id", F.explode(F.array(*parse_failures)).alias("cell")
        )
        return exploded_df.filter("cell IS NOT NULL").select("row_id", "cell.*")

    return union_feed_reports(select_unparseable)


def profile_columns(bank: Bank) -> DataFrame:
    """Profile each raw column: null, blank and padded counts, exact cardinality and mode."""

    def count_values(feed: Feed) -> DataFrame:
        unpivoted_df = bank.raw(feed).unpivot(
            [], list(feed.columns), "column_name", "value"
        )
        return unpivoted_df.groupBy("column_name", "value").count()

    # Add a zero-count null row per column so that empty feeds still appear in the report.
    values_sql = ", ".join(
        f"('{feed.name}', '{name}')" for feed in FEEDS for name in feed.columns
    )
    counts_df = union_feed_reports(count_values)
    placeholders_df = counts_df.sparkSession.sql(
        f"SELECT *, string(NULL), 0L FROM VALUES {values_sql}"
    )

    value = F.col("value")
    count = F.col("count")
    trimmed = F.trim("value")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value)))
    # Use small tasks: each holds all its distinct values in memory, and every row adds several.
    return materialize_in_small_tasks(
        counts_df.union(placeholders_df)
        .groupBy("feed", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_if(value.isNull(), count).alias("null_count"),
            sum_if(trimmed == "", count).alias("blank_count"),
            sum_if((trimmed != "") & (trimmed != value), count).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def measure_arrival_delays(transactions: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Summarize the arrival delays and distinct dates of clean transactions per load date."""
    load_date = utc_date(F.col("ingestion_date"))
    delay_counts = transactions.groupBy(
        load_date.alias("load_date"),
        F.datediff(load_date, "transaction_date").alias("delay"),
    ).count()
    load_window = Window.partitionBy("load_date")
    running_count = F.sum("count").over(load_window.orderBy("delay"))
    total_count = F.sum("count").over(load_window)
    return (
        delay_counts.withColumn("covers_most", 100 * running_count >= 99 * total_count)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(F.col("delay") > on_time_days, F.col("count")).alias("late_rows"),
            F.count("*").alias("dates_touched"),
            F.min(F.when(F.col("covers_most"), F.col("delay"))).alias("p99_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def find_inconsistent_transactions(
    fact: DataFrame, accounts: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Flag transactions with cross-field or account inconsistencies that no validation rule covers.

    ``skewed_like`` is passed through to ``lookup``.
    """
    account_attrs = accounts.selectExpr(
        "account_id",
        "opening_date",
        "closing_date",
        "account_status",
        "currency AS held_in",
    )
    transaction_date = F.col("transaction_date")
    checks = {
        "before_opening": transaction_date < F.col("opening_date"),
        "after_closing": transaction_date > F.col("closing_date"),
        "on_dormant_account": F.col("account_status") == "Dormant",
        "currency_mismatch": F.col("currency") != F.col("held_in"),
        "date_mismatch": transaction_date != utc_date(F.col("transaction_timestamp")),
    }
    return (
        lookup(
            fact,
            account_attrs,
            ["account_id"],
            spread_by="transaction_id",
            skewed_like=skewed_like,
        )
        .withColumns({name: is_true(condition) for name, condition in checks.items()})
        .filter(" OR ".join(checks))
        .select("transaction_id", "account_id", *checks)
    )
