"""Customer profiles and RFM scores for marketing, with one row per customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import days_since
from tellerlake.functions.money import MONEY_TYPE, is_bookable, sum_if, to_cents
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.plans import terms
from tellerlake.sources.scratch import materialize


def build_customer_profiles(
    fact: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a profile for each customer with their holdings, activity and most used channel."""
    holdings = accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_count"),
        F.count_if("is_active").alias("active_account_count"),
        F.min("opening_date").alias("first_opening_date"),
    )
    is_completed = terms.is_completed()
    amount = F.col("amount")
    agg_exprs = {
        "transaction_count": F.count("*"),
        "failed_count": F.count_if(terms.is_failed()),
        "total_inflow": sum_if(
            is_completed & terms.is_type(*terms.INFLOW_TYPES), amount
        ),
        "total_outflow": sum_if(
            is_completed & terms.is_type(*terms.OUTFLOW_TYPES), amount
        ),
    }
    channel_activity = fact.groupBy("customer_id", "transaction_channel").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.max(F.when(is_completed, F.col("transaction_date"))).alias("last_date"),
        F.count_if(is_completed).alias("uses"),
    )
    usage_sort_key = F.when(
        F.col("uses") > 0, F.struct(-F.col("uses"), "transaction_channel")
    )
    activity = channel_activity.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in agg_exprs],
        F.max("last_date").alias("last_transaction_date"),
        F.min(usage_sort_key)["transaction_channel"].alias("main_channel"),
    )
    zero_fill_columns = ("account_count", "active_account_count", *agg_exprs)
    return (
        customers.select("customer_id", "full_name", "email")
        .join(holdings, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in zero_fill_columns})
    )


def rfm_scores(fact: DataFrame, today: date, num_bands: int = 5) -> DataFrame:
    """Score paying customers from 1 to ``num_bands`` on recency, frequency and monetary value.

    Scores are based on the exact number of customers ranked strictly lower, so ties score the same.
    """
    amount = F.col("amount")
    customer_metrics = materialize(
        fact.filter(
            terms.is_completed() & terms.is_type("Payment") & is_bookable(amount)
        )
        .groupBy("customer_id")
        .agg(
            days_since(F.max("transaction_date"), today).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum(to_cents(amount)).cast(MONEY_TYPE).alias("monetary"),
        )
    )
    metric_exprs = {
        "r_score": (-F.col("recency_days")).cast(MONEY_TYPE),
        "f_score": F.col("frequency").cast(MONEY_TYPE),
        "m_score": F.col("monetary"),
    }
    ranked_metrics = with_running_aggregates(
        customer_metrics.withColumns(metric_exprs).unpivot(
            "customer_id", list(metric_exprs), "score", "merit"
        ),
        ["score"],
        ["merit", "customer_id"],
        place=RunningAggregate("sum", F.lit(1)),
        customers=RunningAggregate("sum", F.lit(1), "whole"),
    )
    # To score above band b, a customer must exceed the value at rank ceil(b * customers / num_bands).
    # Collecting these few thresholds per score avoids a join back to the customers.
    thresholds = (
        ranked_metrics.withColumn("band", F.explode(F.lit(list(range(1, num_bands)))))
        .filter(f"place = (band * customers + {num_bands - 1}) div {num_bands}")
        .select("score", "merit")
        .collect()
    )

    def build_score_expr(score_name: str):
        exceeded_flags = [
            (metric_exprs[score_name] > row.merit).cast("int")
            for row in thresholds
            if row.score == score_name
        ]
        return sum(exceeded_flags, F.lit(1))

    return customer_metrics.withColumns(
        {score_name: build_score_expr(score_name) for score_name in metric_exprs}
    )
