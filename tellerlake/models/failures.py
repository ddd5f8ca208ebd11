"""Transaction failure prediction, using only features known before the outcome."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.models.scorecard import CategoricalFeature, BinnedFeature, Scorecard
from tellerlake.sources.scratch import materialize

CATEGORIES = (
    "transaction_channel",
    "transaction_type",
    "transaction_hour",
    "merchant_category",
    "account_type",
    "currency",
)
FEATURES = (
    *map(CategoricalFeature, CATEGORIES),
    CategoricalFeature(
        "route", "concat_ws(' by ', transaction_type, transaction_channel)"
    ),
    CategoricalFeature("weekend", "transaction_day_of_week IN (1, 7)"),
    BinnedFeature("amount", [2**power for power in range(4, 22)]),
)


def failure_probabilities(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on the transactions dated before ``cutoff`` and score the rest."""
    input_cols = (*CATEGORIES, "transaction_day_of_week", "amount", "transaction_date")
    df = materialize(fact_df.select("transaction_id", "is_failed", *input_cols))
    is_train = F.col("transaction_date") < cutoff
    scorecard = Scorecard.fit(df.filter(is_train), FEATURES, "is_failed")
    return scorecard.scored(
        df.filter(~is_train), ["transaction_id", "is_failed"], "failure_probability"
    )
