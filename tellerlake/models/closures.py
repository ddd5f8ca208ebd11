"""Account closure prediction. Inactivity tends to precede closure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.checks import is_true
from tellerlake.models.scorecard import CategoricalFeature, BinnedFeature, Scorecard
from tellerlake.plans import terms
from tellerlake.sources.scratch import materialize

RECENT_DAYS, EARLIER_DAYS = 60, 180

FEATURES = (
    CategoricalFeature("account_type"),
    CategoricalFeature("account_tier"),
    BinnedFeature("age_days", (60, 180, 365), "datediff(cutoff, opening_date)"),
    BinnedFeature("idle_days", (0, 7, 14, 30, 60, 90, 130, 180, 240, 365)),
    BinnedFeature("unused_days", (0, 30, 90, 180)),
    # Expected transaction count over the idle period, at the account's historical rate.
    BinnedFeature(
        "missed",
        (0.5, 1, 2, 4, 8),
        "transactions * idle_days / (seen_days - idle_days + 30)",
    ),
    BinnedFeature("recent", (1, 2, 4, 8)),
    BinnedFeature("decline", (1, 2, 4, 8), "(earlier + 1) / (recent + 1)"),
)


def closure_dates(versions_df: DataFrame) -> DataFrame:
    """Return each account's earliest closing date among its valid Closed records."""
    closed_df = versions_df.filter(F.col("account_status") == "Closed")
    return closed_df.groupBy("account_id").agg(F.min("closing_date").alias("closed_on"))


def build_candidates(
    fact_df: DataFrame,
    accounts_df: DataFrame,
    closures_df: DataFrame,
    cutoffs: Sequence[date],
    horizon_days: int,
) -> DataFrame:
    """Return the accounts open at each cutoff, with prior activity features and a closure label."""
    exploded_cutoffs = F.explode(F.lit(list(cutoffs)))
    days_ago = F.datediff("cutoff", "transaction_date")
    activity_df = (
        fact_df.withColumn("cutoff", exploded_cutoffs)
        .filter(days_ago > 0)
        .groupBy("account_id", "cutoff")
        .agg(
            F.min(days_ago).alias("idle_days"),
            F.min(F.when(terms.is_customer_initiated(), days_ago)).alias("unused_days"),
            F.max(days_ago).alias("seen_days"),
            F.count("*").alias("transactions"),
            F.count_if(days_ago <= RECENT_DAYS).alias("recent"),
            F.count_if(days_ago.between(RECENT_DAYS + 1, EARLIER_DAYS)).alias(
                "earlier"
            ),
        )
    )
    days_to_close = F.datediff("closed_on", "cutoff")
    return (
        accounts_df.select("account_id", "account_type", "account_tier", "opening_date")
        .join(closures_df, "account_id", "left")
        .withColumn("cutoff", exploded_cutoffs)
        .filter(
            F.expr("account_id IS NOT NULL AND opening_date < cutoff")
            & ~is_true(days_to_close < 0)
        )
        .join(activity_df, ["account_id", "cutoff"], "left")
        .withColumn("did_close", is_true(days_to_close < horizon_days).cast("int"))
        .drop("closed_on")
    )


def closure_probabilities(
    fact_df: DataFrame,
    accounts_df: DataFrame,
    versions_df: DataFrame,
    train_cutoff: date,
    score_cutoff: date,
    horizon_days: int = 120,
) -> DataFrame:
    """Train on the accounts open at ``train_cutoff`` and score those open at ``score_cutoff``."""
    if (score_cutoff - train_cutoff).days < horizon_days:
        raise ValueError(
            "The outcomes learned from must be known by the day of scoring"
        )
    cutoffs = [train_cutoff, score_cutoff]
    df = materialize(
        build_candidates(
            fact_df, accounts_df, closure_dates(versions_df), cutoffs, horizon_days
        )
    )
    train_df, score_df = (df.filter(F.col("cutoff") == cutoff) for cutoff in cutoffs)
    scorecard = Scorecard.fit(train_df, FEATURES, "did_close", caution=200.0)
    return scorecard.scored(
        score_df, ["account_id", "did_close"], "closure_probability"
    )
