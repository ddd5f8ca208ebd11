"""Merchant category imputation.

Known merchants get the most frequent category of their payments. Unseen merchants are classified by
naive Bayes on name tokens and a log-scale amount bucket. The model is a table of counts joined to
the input, so it scales to any number of tokens and categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.dedup import first_per_key
from tellerlake.operators.joins import lookup
from tellerlake.sources.scratch import materialize, materialize_and_discard

# Additive smoothing: the pseudocount added to every token in every category.
SMOOTHING = 0.1


def merchant_features() -> Column:
    tokens = F.regexp_extract_all("name", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_append(
        F.array_distinct(tokens), F.concat_ws("=", F.lit("size"), "size")
    )


def build_known_merchants(labelled_df: DataFrame) -> DataFrame:
    """Return each name's most frequent category (smallest on ties) and its mean amount bucket."""
    category = F.col("merchant_category").alias("predicted_category")
    counts_df = labelled_df.groupBy("name", category).agg(
        F.count("*").alias("votes"), F.round(F.avg("size")).cast("int").alias("size")
    )
    return first_per_key(counts_df, ["name"], ["votes DESC", "predicted_category"])


def classify(unseen_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each ``traits`` array with an in-vocabulary feature.

    Each known merchant counts once, so large ones do not dominate. Only categories with at least
    one matching feature are candidates.
    """
    train_features_df = known_df.select(
        "predicted_category", F.explode(merchant_features()).alias("trait")
    )
    counts_df = materialize(
        train_features_df.groupBy("trait", "predicted_category").count()
    )
    # Drop features unique to one merchant, since they do not generalize.
    shared_df = (
        counts_df.groupBy("trait")
        .agg(F.sum("count").alias("merchants"))
        .filter("merchants > 1")
    )
    vocabulary_df = materialize(shared_df.select("trait"))
    categories_df = known_df.groupBy("predicted_category").agg(
        F.ln(F.count("*")).alias("prior"),
        F.ln(
            F.sum(F.size(merchant_features())) + SMOOTHING * vocabulary_df.count()
        ).alias("dilution"),
    )

    exploded_df = (
        unseen_df.select("traits").distinct().withColumn("trait", F.explode("traits"))
    )
    in_vocabulary_df = (
        lookup(exploded_df, vocabulary_df, ["trait"], "left_semi", spread_by="traits")
        .groupBy("traits")
        .agg(F.collect_list("trait").alias("telling"))
        .select(
            "traits",
            F.size("telling").alias("telling"),
            F.explode("telling").alias("trait"),
        )
    )
    scores_df = (
        lookup(
            in_vocabulary_df,
            counts_df,
            ["trait"],
            "inner",
            spread_by="traits",
            skewed_like=exploded_df,
        )
        .groupBy("traits", "telling", "predicted_category")
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence"))
    )
    candidates_df = lookup(
        scores_df, categories_df, ["predicted_category"], spread_by="traits"
    )
    order_by = [
        "round(prior + evidence - telling * dilution, 9) DESC",
        "predicted_category",
    ]
    predictions_df = first_per_key(candidates_df, ["traits"], order_by).select(
        "traits", "predicted_category"
    )
    return materialize_and_discard([counts_df, vocabulary_df], predictions_df)


def predicted_categories(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on categorized rows dated before ``cutoff`` and predict all others with a merchant."""
    output_cols = ["transaction_id", "merchant_name", "merchant_category"]
    is_train = (F.col("transaction_date") < cutoff) & (F.col("merchant_category") != "")
    df = materialize(
        fact_df.filter("merchant_name != ''").select(
            *output_cols,
            F.lower("merchant_name").alias("name"),
            F.round(F.log2("amount")).try_cast("int").alias("size"),
            is_train.eqNullSafe(True).alias("teaches"),
        )
    )
    known_df = materialize(build_known_merchants(df.filter("teaches")))
    category_lookup_df = known_df.select("name", "predicted_category")
    joined_df = lookup(
        df.filter("NOT teaches"),
        category_lookup_df,
        ["name"],
        spread_by="transaction_id",
    )
    is_unseen = F.col("predicted_category").isNull()
    unseen_df = materialize(
        joined_df.filter(is_unseen).select(
            *output_cols, merchant_features().alias("traits")
        )
    )
    fallback_category = known_df.agg(F.mode("predicted_category", True)).first()[0]
    predictions_df = lookup(
        unseen_df, classify(unseen_df, known_df), ["traits"], spread_by="transaction_id"
    )
    predictions_df = predictions_df.select(
        *output_cols, F.coalesce("predicted_category", F.lit(fallback_category))
    )
    return (
        joined_df.filter(~is_unseen)
        .select(*output_cols, "predicted_category")
        .union(predictions_df)
    )
