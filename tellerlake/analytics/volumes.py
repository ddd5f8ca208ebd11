"""Transaction volume by month, geography, hour and merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_index, month_start
from tellerlake.functions.money import MONEY_TYPE, is_bookable, to_cents
from tellerlake.operators.dedup import top_n_per_key
from tellerlake.operators.joins import lookup
from tellerlake.plans import terms
from tellerlake.plans.feeds import CHANNELS
from tellerlake.sources.scratch import materialize

GEOGRAPHY_LEVELS = {
    "region": "region",
    "state": "state",
    "city": "city",
    "branch": "branch_id",
}


def monthly_by_currency(fact: DataFrame) -> DataFrame:
    """Sum completed volume per month and currency, with month-over-month growth and YTD totals."""
    monthly_totals = (
        fact.filter(terms.is_completed())
        .groupBy(
            month_start(F.col("transaction_date")).alias("month_start"), "currency"
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_value"),
            F.avg("amount").alias("avg_value"),
        )
    )
    month = month_index(F.col("month_start"))
    previous_month_window = (
        Window.partitionBy("currency").orderBy(month).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("currency", F.year("month_start")).orderBy(month)
    return (
        monthly_totals.withColumn(
            "previous_month_value", F.sum("total_value").over(previous_month_window)
        )
        .withColumn(
            "growth_factor", F.try_divide("total_value", "previous_month_value")
        )
        .withColumn("year_to_date_value", F.sum("total_value").over(ytd_window))
    )


def geography_rollup(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up activity and distinct customers by branch, city, state and region, with a grand total."""
    # The rollup expands each row into five, so pre-aggregate transactions by branch and customer.
    customer_totals = materialize(
        fact.groupBy("branch_id", "customer_id").agg(*terms.activity_totals())
    )
    branch_locations = branches.select(*GEOGRAPHY_LEVELS.values())
    levels_finest_first = F.lit([*reversed(GEOGRAPHY_LEVELS), "total"])
    return (
        lookup(
            customer_totals,
            branch_locations,
            ["branch_id"],
            "inner",
            spread_by="customer_id",
        )
        .rollup(*GEOGRAPHY_LEVELS.values())
        .agg(
            F.get(levels_finest_first, F.bit_count(F.grouping_id())).alias("geo_level"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("failed_count").alias("failed_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("completed_value").alias("completed_value"),
        )
        .selectExpr("geo_level", "* EXCEPT (geo_level)")
    )


def channel_load(fact: DataFrame) -> DataFrame:
    """Compute per-channel counts and the failure and reversal rates for each hour of the week."""
    slot_keys = ["transaction_day_of_week", "transaction_hour"]
    count_exprs = {
        f"{name.lower().replace(' ', '_')}_count": F.count_if(
            F.col("transaction_channel") == name
        )
        for name in CHANNELS
    } | {"transaction_count": F.count("*")}
    hourly_load = fact.groupBy(*slot_keys).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.avg(terms.is_failed().cast("int")).alias("failure_rate"),
        F.avg(terms.is_reversed().cast("int")).alias("reversal_rate"),
    )
    week_hours = fact.sparkSession.range(0, 7 * 24, numPartitions=1)
    all_slots = week_hours.selectExpr("int(id div 24 + 1)", "int(id % 24)").toDF(
        *slot_keys
    )
    return all_slots.join(hourly_load, slot_keys, "left").fillna(0, list(count_exprs))


def top_merchants(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top merchants by spend in each category and currency, with their share of spend."""
    amount = F.col("amount")
    merchant_totals = materialize(
        fact.filter(terms.is_merchant_payment() & is_bookable(amount))
        .groupBy(
            F.struct("merchant_category", "currency").alias("market"), "merchant_name"
        )
        .agg(
            F.sum(to_cents(amount)).cast(MONEY_TYPE).alias("total_spend"),
            F.count("*").alias("payment_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    order_by = ["total_spend DESC", "merchant_name"]
    market_totals = merchant_totals.groupBy("market").agg(
        F.sum("total_spend").alias("market_spend")
    )
    return (
        top_n_per_key(merchant_totals, ["market"], order_by, top_n, "spend_rank")
        .join(market_totals, "market")
        .selectExpr(
            "market.*",
            "spend_rank",
            *merchant_totals.columns[1:],
            "try_divide(double(total_spend), double(market_spend)) AS spend_share",
        )
    )
