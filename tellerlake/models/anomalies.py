"""Score how anomalous each transaction is for its account.

Each account has a baseline for four features: amount (by type and currency), time of day, channel
and merchant. A transaction's *surprisal* for a feature is its negative log probability given the
account's other transactions (leave-one-out), so it cannot mask its own anomaly. Accounts with
little history are scored mostly against the bank-wide prior.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.money import MAX_BOOKABLE_AMOUNT
from tellerlake.operators.joins import lookup
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.plans.feeds import CHANNELS
from tellerlake.sources.scratch import materialize, materialize_and_discard

ID_COLUMN = "transaction_id"
OUTPUT_COLUMNS = (ID_COLUMN, "account_id", "transaction_timestamp", "amount")

# Weight of the bank-wide prior, as a pseudo-count of account transactions.
PRIOR_WEIGHT = 5
HOURS_PER_BAND = 4
# Variance floor for log amounts; keeps a standing order's first small change from looking extreme.
MIN_VARIANCE = 0.05
# Degrees of freedom of the Student's t-distribution used to model log amounts.
DEGREES_OF_FREEDOM = 8

# Categorical features with a fixed set of levels.
CATEGORY_LEVELS = {
    "hour": range(1, 24 // HOURS_PER_BAND + 1),
    "channel": range(1, len(CHANNELS) + 1),
}


def _extract_features(fact: DataFrame) -> DataFrame:
    """Extract the scoring features, with categorical levels indexed from 1.

    NaN and infinite amounts are capped at ``MAX_BOOKABLE_AMOUNT``.
    """
    channel = F.array_position(F.lit(list(CHANNELS)), F.col("transaction_channel"))
    merchant = F.when(
        F.col("merchant_name") != "", F.xxhash64(F.lower("merchant_name"))
    )
    return fact.select(
        *OUTPUT_COLUMNS,
        F.xxhash64("transaction_type", "currency").alias("kind"),
        F.ln(F.least("amount", F.lit(MAX_BOOKABLE_AMOUNT))).alias("size"),
        F.expr(f"int(transaction_hour div {HOURS_PER_BAND} + 1) AS hour"),
        channel.cast("int").alias("channel"),
        merchant.alias("merchant"),
    )


def _aggregate_stats(features: DataFrame) -> DataFrame:
    """Return one row per account and kind, with feature sums at three levels.

    ``peers`` is grouped by account and kind, ``own`` by account, and ``bank`` by kind.
    """
    terms = {
        "n": "1",
        "paid": "int(merchant IS NOT NULL)",
        "size": "size",
        "square": "size * size",
    }
    for feature, levels in CATEGORY_LEVELS.items():
        terms |= {f"{feature}_{level}": f"int({feature} = {level})" for level in levels}

    def sum_as_struct(exprs: Iterable[str], name: str) -> Column:
        sums = ", ".join(f"sum({expr}) AS {term}" for term, expr in zip(terms, exprs))
        return F.expr(f"struct({sums}) AS {name}")

    peer_stats = materialize(
        features.groupBy("account_id", "kind").agg(
            sum_as_struct(terms.values(), "peers")
        )
    )
    peer_fields = [f"peers.{term}" for term in terms]
    account_stats = peer_stats.groupBy("account_id").agg(
        sum_as_struct(peer_fields, "own")
    )
    bank_stats = materialize(
        peer_stats.groupBy("kind").agg(sum_as_struct(peer_fields, "bank"))
    )
    with_account_stats = lookup(
        peer_stats, account_stats, ["account_id"], spread_by="kind"
    )
    stats = lookup(
        with_account_stats,
        bank_stats,
        ["kind"],
        spread_by="account_id",
        skewed_like=peer_stats,
    )
    return materialize_and_discard([peer_stats, bank_stats], stats)


def _build_baselines(stats: DataFrame) -> DataFrame:
    """Compute smoothed log-amount moments and the surprisal of each categorical level."""

    def smoothed_expr(group: str, term: str) -> str:
        return f"({group}.{term} + {PRIOR_WEIGHT} * bank.{term} / bank.n)"

    def surprisal_expr(term: str) -> str:
        return f"ln(try_divide({smoothed_expr('own', 'n')} - 1, {smoothed_expr('own', term)} - 1))"

    return stats.selectExpr(
        "account_id",
        "kind",
        "own.paid",
        f"{smoothed_expr('peers', 'n')} - 1 AS others",
        f"{smoothed_expr('peers', 'size')} AS sizes",
        f"{smoothed_expr('peers', 'square')} AS squares",
        *[
            f"array({', '.join(surprisal_expr(f'{feature}_{level}') for level in levels)}) AS by_{feature}"
            for feature, levels in CATEGORY_LEVELS.items()
        ],
    )


def _surprisal_scores() -> dict[str, Column]:
    mean = F.expr("(sizes - size) / others")
    variance = F.expr("(squares - size * size) / others") - mean**2
    z_squared = (F.col("size") - mean) ** 2 / F.greatest(variance, F.lit(MIN_VARIANCE))
    return {
        "amount": (DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(z_squared / DEGREES_OF_FREEDOM),
        "hour": F.expr("element_at(by_hour, hour)"),
        "channel": F.expr("element_at(by_channel, channel)"),
        # Halved because merchant has much higher cardinality per account than hour or channel.
        "merchant": F.expr("coalesce(ln(paid / visits) / 2, 0)"),
    }


def _round_score(value: Column) -> Column:
    """Round to four decimals so that floating-point summation order does not affect ranking."""
    return F.rint(value * 1e4) / 1e4


def anomaly_scores(fact: DataFrame) -> DataFrame:
    """Return each transaction with its four surprisals, their sum, the main reason and a 1-based rank."""
    features = materialize(_extract_features(fact))
    by_merchant = features.filter("merchant IS NOT NULL").groupBy(
        "account_id", "merchant"
    )
    merchant_counts = by_merchant.agg(F.count("*").alias("visits"))
    enriched = lookup(
        features, merchant_counts, ["account_id", "merchant"], spread_by=ID_COLUMN
    )
    stats = _aggregate_stats(features)
    baselines = _build_baselines(stats)
    enriched = lookup(
        enriched,
        baselines,
        ["account_id", "kind"],
        spread_by=ID_COLUMN,
        skewed_like=features,
    )

    surprisals = {
        f"{feature}_surprise": _round_score(score)
        for feature, score in _surprisal_scores().items()
    }
    reasons = [
        f"({name} AS size, '{name.partition('_')[0]}' AS habit)" for name in surprisals
    ]
    scored = materialize_and_discard(
        [features, stats],
        enriched.withColumns(surprisals).select(
            *OUTPUT_COLUMNS,
            *surprisals,
            _round_score(F.expr(" + ".join(surprisals))).alias("anomaly_score"),
            F.expr(f"greatest({', '.join(reasons)}).habit AS main_reason"),
        ),
    )
    with_sort_key = scored.withColumn("usualness", -F.col("anomaly_score"))
    ranked = with_running_aggregates(
        with_sort_key,
        [],
        ["usualness", ID_COLUMN],
        anomaly_rank=RunningAggregate("sum", F.lit(1)),
    )
    return ranked.drop("usualness")
