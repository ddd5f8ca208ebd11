"""Customer segmentation by transaction activity and channel usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.money import is_finite
from tellerlake.plans import terms
from tellerlake.session import run_concurrently
from tellerlake.sources.scratch import materialize

CHANNEL_GROUPS = {
    "digital_share": ("Mobile", "Internet Banking"),
    "atm_share": ("ATM",),
    "branch_share": ("Branch",),
}
CUSTOMERS_PER_TASK = 500_000


def _exact_mean(value: Column) -> Column:
    """Compute an order-independent decimal mean, so identical customers get identical features."""
    return F.avg(value.cast("decimal(20,13)")).cast("double")


def build_customer_features(fact_df: DataFrame) -> DataFrame:
    """Aggregate completed transactions per customer: count, mean log amount and channel shares."""
    channel = F.col("transaction_channel")
    return (
        fact_df.filter(terms.is_completed() & is_finite(F.col("amount")))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            _exact_mean(F.ln("amount")).alias("mean_log_amount"),
            *[
                F.avg(channel.isin(*channels).cast("int")).alias(name)
                for name, channels in CHANNEL_GROUPS.items()
            ],
        )
    )


def _standardize_features(customers_df: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant."""
    features = [
        F.ln("transaction_count"),
        *map(F.col, ["mean_log_amount", *CHANNEL_GROUPS]),
    ]
    moments = [
        F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))
        for feature in features
    ]
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, customers_df.agg(*moments).first())
        if stddev
    ]


def segment_customers(
    fact_df: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return customer features with a ``segment`` from the lowest-cost of several k-means runs."""
    customers_df = materialize(build_customer_features(fact_df))
    features = _standardize_features(customers_df)
    if not features:
        return customers_df.withColumn("segment", F.lit(0))
    num_customers = customers_df.count()
    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(features))
    )
    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    partitioned_df = features_df.repartition(
        num_customers // CUSTOMERS_PER_TASK + 2, "customer_id"
    )
    train_df = partitioned_df.sortWithinPartitions("customer_id").select("features")
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=2e-3)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        fact_df.sparkSession, [partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_customers, 9)
    )
    return best_model.transform(features_df).select(
        *customers_df.columns, F.col("prediction").alias("segment")
    )
