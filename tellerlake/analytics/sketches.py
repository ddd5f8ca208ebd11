"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import month_start
from tellerlake.functions.money import is_finite
from tellerlake.plans import terms

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# A KLL sketch of this size takes at most 400 KB, with rank error below 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# A frequent-items sketch with this many entries has a count error below 0.04% of the total count.
TRACKED_VALUES = 10_000
MERGING_TASKS = 256


def _merge_bucket() -> Column:
    """Return the bucket key for a two-stage merge, so no single task has to merge every sketch."""
    return F.spark_partition_id() % MERGING_TASKS


def customer_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers with a completed transaction, per month and channel."""
    month = month_start(F.col("transaction_date")).alias("month_start")
    return (
        fact.filter(terms.is_completed())
        .withColumn("merger", _merge_bucket())
        .groupBy(month, "transaction_channel", "merger")
        .agg(F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"))
        .groupBy("month_start", "transaction_channel")
        .agg(F.hll_union_agg("customers").alias("customers"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from sketches by month and year, per channel and for ``All``."""
    month = F.col("month_start").cast("string")
    return (
        sketches.withColumn(
            "period", F.explode(F.array(month.substr(1, 7), month.substr(1, 4)))
        )
        .withColumn("channel", F.explode(F.array("transaction_channel", F.lit("All"))))
        .groupBy("period", "channel")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            )
        )
    )


def amount_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of completed transaction amounts, per transaction type and currency."""
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        fact.filter(terms.is_completed() & is_finite(F.col("amount")))
        .withColumn("merger", _merge_bucket())
        .groupBy("transaction_type", "currency", "merger")
        .agg(F.kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("transaction_type", "currency")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("row_count", F.kll_sketch_get_n_double("sketch"))
        .withColumn("amounts", F.map_from_arrays(F.lit(list(percentiles)), quantiles))
        .selectExpr("*", "explode(amounts) AS (percentile, approx_amount)")
        .select(
            "transaction_type", "currency", "percentile", "row_count", "approx_amount"
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find trimmed, non-empty values making up at least ``min_share`` of their column, in one scan.

    There are no false negatives, but values slightly below ``min_share`` may be included.
    """
    threshold = 0.9 * min_share
    values = (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn("value", F.trim("value"))
        .filter("value != ''")
    )
    return (
        values.withColumn("merger", _merge_bucket())
        .groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
            F.count("*").alias("count"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
            F.sum("count").alias("total_count"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
        )
        .filter(F.col("count") >= threshold * F.col("total_count"))
        .selectExpr(
            "column_name", "item AS key_value", "count AS approx_count", "total_count"
        )
    )
