"""Test models against simple baselines on held-out data, and with degenerate training data."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tellerlake.jobs import JOBS
from tellerlake.models import (
    anomalies,
    closures,
    failures,
    forecast,
    merchants,
    segments,
)
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import ACCOUNTS
from tellerlake.sources.scratch import materialize
from tests.building import NOON, make_fact, collect_tuples

OCTOBER = date(2024, 10, 1)
DECEMBER = date(2024, 12, 4)
LATER_DATE_OVERRIDES = {"transaction_date": DECEMBER}


@pytest.fixture(scope="module")
def extract(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def job(spark, extract):
    return lambda name: JOBS[name](spark, extract)


@pytest.fixture(scope="module")
def bank(spark, extract):
    return Bank.from_extract(spark, extract)


@pytest.fixture(scope="module")
def fact(bank):
    return materialize(bank.fact())


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_failure_model_beats_channel_rate_baseline_without_label_leakage(fact, job):
    columns = ("transaction_id", "transaction_date", "transaction_channel", "is_failed")
    transactions = fact.select(*columns).toPandas()
    train = transactions[transactions.transaction_date < OCTOBER]
    result_df = job("transaction_failure_model")
    scored = result_df.toPandas().merge(transactions)
    assert len(scored) == len(transactions) - len(train)

    channel_rates = train.groupby("transaction_channel").is_failed.mean()
    auc = compute_roc_auc(scored.is_failed, scored.failure_probability)
    baseline_auc = compute_roc_auc(
        scored.is_failed, scored.transaction_channel.map(channel_rates)
    )
    print("failure area, baseline", (auc, baseline_auc))
    assert auc > baseline_auc + 0.03
    brier_score = ((scored.failure_probability - scored.is_failed) ** 2).mean()
    assert brier_score < ((train.is_failed.mean() - scored.is_failed) ** 2).mean()

    altered_label = F.when(
        F.col("transaction_date") < OCTOBER, F.col("is_failed")
    ).otherwise(1)
    relabeled_df = fact.withColumn("is_failed", altered_label).repartition(3)
    rescored_df = failures.failure_probabilities(relabeled_df, OCTOBER)
    columns = ("transaction_id", "failure_probability")
    assert collect_tuples(rescored_df, *columns) == collect_tuples(result_df, *columns)


@pytest.mark.parametrize(
    ("past", "expected"), [([], 0), (["Failed"] * 2, 1), (["Reversed"], 0)]
)
def test_failure_model_with_empty_or_single_class_training_data(spark, past, expected):
    rows = [{"transaction_status": status} for status in past] + [
        LATER_DATE_OVERRIDES | {"amount": float("nan")}
    ]
    scored_df = failures.failure_probabilities(make_fact(spark, rows), OCTOBER)
    assert collect_tuples(scored_df, "failure_probability") == [(expected,)]


@pytest.mark.parametrize(
    "channel", ["Mobile", "ATM"], ids=["indistinguishable", "separable"]
)
def test_failure_model_with_two_training_rows(spark, channel):
    train_rows = [{}, {"transaction_status": "Failed", "transaction_channel": channel}]
    edge_case_row = LATER_DATE_OVERRIDES | {
        "amount": float("inf"),
        "currency": None,
        "merchant_category": "New",
    }
    scored_df = failures.failure_probabilities(
        make_fact(spark, [*train_rows, LATER_DATE_OVERRIDES, edge_case_row]), OCTOBER
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_tuples(scored_df, "failure_probability")
    )


def test_failure_model_learns_rare_levels_of_high_cardinality_feature(spark):
    levels = [{"merchant_category": f"K{n}"} for n in range(700)]
    train_rows = [
        level | {"transaction_status": "Failed" if n % 2 else "Completed"}
        for n, level in enumerate(levels)
        for _ in range(20 if n < 500 else 10)
    ]
    rows = train_rows + [
        level | LATER_DATE_OVERRIDES | {"transaction_id": f"{n:03}"}
        for n, level in enumerate(levels)
    ]
    scored = collect_tuples(
        failures.failure_probabilities(make_fact(spark, rows), OCTOBER)
    )
    assert all(
        abs(probability - n % 2) < 0.1 for n, (_, _, probability) in enumerate(scored)
    )


def test_merchant_model_handles_large_vocabulary_and_many_categories(spark):
    def make_merchant_rows(suffix: str) -> list[dict]:
        return [
            {"merchant_name": f"word{n} {suffix}", "merchant_category": f"K{n % 250}"}
            for n in range(8000)
        ]

    rows = [
        *make_merchant_rows("north"),
        *make_merchant_rows("south"),
        *(row | LATER_DATE_OVERRIDES for row in make_merchant_rows("new")),
    ]
    scored_df = merchants.predicted_categories(make_fact(spark, rows), OCTOBER)
    assert scored_df.where("predicted_category = merchant_category").count() == 8000


def test_merchant_model_beats_name_lookup_baseline(fact, job):
    labeled_df = fact.where("merchant_name != '' AND merchant_category != ''")
    train = labeled_df.where(F.col("transaction_date") < OCTOBER)
    train = train.selectExpr(
        "lower(merchant_name) AS name", "merchant_category"
    ).toPandas()
    scored = job("merchant_category_model").toPandas()
    assert len(scored) == fact.where("merchant_name != ''").count() - len(train)
    assert scored.predicted_category.isin(train.merchant_category).all()

    scored = scored[scored.merchant_category.fillna("") != ""]
    mode_by_name = train.groupby("name").merchant_category.agg(
        lambda values: values.mode()[0]
    )
    lookup_predictions = scored.merchant_name.str.lower().map(mode_by_name)
    baseline_correct = (
        lookup_predictions.fillna(train.merchant_category.mode()[0])
        == scored.merchant_category
    )
    model_correct = scored.predicted_category == scored.merchant_category
    is_unseen = lookup_predictions.isna()
    print(
        "merchant accuracy, baseline", (model_correct.mean(), baseline_correct.mean())
    )
    print(
        "new merchant accuracy, baseline",
        (model_correct[is_unseen].mean(), baseline_correct[is_unseen].mean()),
    )
    assert model_correct.mean() >= baseline_correct.mean()
    assert model_correct[is_unseen].mean() > baseline_correct[is_unseen].mean() + 0.2


def test_merchant_model_with_minimal_training_data(spark):
    rows_to_score = [
        LATER_DATE_OVERRIDES | {"merchant_name": "SHOP"},
        LATER_DATE_OVERRIDES | {"merchant_name": "?", "amount": float("nan")},
        LATER_DATE_OVERRIDES | {"merchant_name": ""},
        {"merchant_category": ""},
    ]
    two_merchants = [{}, {"merchant_name": "A Shop"}]
    for train_rows, expected in (
        ([], None),
        ([{}], "Grocery"),
        (two_merchants, "Grocery"),
    ):
        scored_df = merchants.predicted_categories(
            make_fact(spark, train_rows + rows_to_score), OCTOBER
        )
        assert collect_tuples(scored_df, "predicted_category") == [(expected,)] * 3


def test_closure_model_beats_inactivity_baseline(bank, fact, job):
    accounts_df = bank.clean(ACCOUNTS)
    cutoff = date(2024, 9, 1)
    versions_df = bank.valid_versions(ACCOUNTS)
    result_df = job("account_closure_model")
    expected_df = closures.closure_probabilities(
        fact, accounts_df, versions_df, date(2024, 5, 1), cutoff
    )
    assert collect_tuples(result_df) == collect_tuples(expected_df)
    history_by_account = fact.where(F.col("transaction_date") < cutoff).groupBy(
        "account_id"
    )
    scored = (
        result_df.join(accounts_df, "account_id")
        .join(
            history_by_account.agg(F.max("transaction_date").alias("last")),
            "account_id",
            "left",
        )
        .withColumn(
            "silence", F.datediff(F.lit(cutoff), F.coalesce("last", "opening_date"))
        )
        .toPandas()
    )
    auc = compute_roc_auc(scored.did_close, scored.closure_probability)
    baseline_auc = compute_roc_auc(scored.did_close, scored.silence)
    print("closure area, baseline", (auc, baseline_auc))
    assert auc > baseline_auc + 0.03

    closed_versions = versions_df.where("account_status = 'Closed'").toPandas()
    closing_dates = closed_versions.groupby("account_id").closing_date.min()
    expected_labels = {
        account_id: int((closing_dates.get(account_id, date.max) - cutoff).days < 120)
        for account_id, opening_date in collect_tuples(
            accounts_df, "account_id", "opening_date"
        )
        if account_id is not None
        and opening_date < cutoff <= closing_dates.get(account_id, date.max)
    }
    assert dict(zip(scored.account_id, scored.did_close)) == expected_labels


def test_segments_are_compact_and_deterministic(fact, job):
    result_df = job("customer_segments")
    customers = result_df.toPandas().set_index("customer_id")
    features = customers.drop(columns="segment")
    features["transaction_count"] = np.log(customers.transaction_count)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), customers.segment]
    print("share of variance left", assigned_sq_distances.sum() / features.size)
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.7 * features.size
    assert collect_tuples(
        segments.segment_customers(fact.repartition(7))
    ) == collect_tuples(result_df)


@pytest.mark.parametrize("customers", [0, 1, 9])
def test_customers_with_identical_features_share_a_segment(spark, customers):
    rows = [{"customer_id": f"C{n}", "amount": 0.1} for n in range(customers)]
    rows.append({"amount": float("inf")})
    assert (
        collect_tuples(segments.segment_customers(make_fact(spark, rows)), "segment")
        == [(0,)] * customers
    )


def test_forecast_beats_trailing_mean_without_data_leakage(fact, job):
    result_df = job("daily_volume_forecast")
    forecasts = result_df.toPandas()
    day_offset = F.datediff("transaction_date", F.lit(DECEMBER)).alias("day")
    transactions = fact.select("branch_id", day_offset).toPandas()
    known_branches = set(transactions.branch_id[transactions.day < 0])
    assert (
        len(forecasts) == 28 * len(known_branches)
        and (forecasts.forecast_count >= 0).all()
    )
    assert (
        forecasts.actual_count.sum()
        == (
            transactions.day.between(0, 27)
            & transactions.branch_id.isin(known_branches)
        ).sum()
    )

    recent_counts = transactions.branch_id[
        transactions.day.between(-56, -1)
    ].value_counts()
    trailing_mean = forecasts.branch_id.map(recent_counts / 56).fillna(0)
    sse, baseline_sse = (
        ((predicted - forecasts.actual_count) ** 2).sum()
        for predicted in (forecasts.forecast_count, trailing_mean)
    )
    print("forecast error over baseline", sse / baseline_sse)
    assert sse <= 0.95 * baseline_sse

    history_only_forecast_df = forecast.branch_forecasts(
        fact.where(F.col("transaction_date") < DECEMBER), DECEMBER
    )
    columns = ("branch_id", "forecast_date", "forecast_count")
    assert collect_tuples(history_only_forecast_df, *columns) == collect_tuples(
        result_df, *columns
    )


@pytest.mark.parametrize("day", [date(1970, 1, 1), date(2024, 1, 1), date(2024, 12, 3)])
def test_forecast_from_a_single_row(spark, day):
    rows = [{"transaction_date": day}, LATER_DATE_OVERRIDES | {"branch_id": "new"}]
    forecasts = collect_tuples(
        forecast.branch_forecasts(make_fact(spark, rows), DECEMBER), "forecast_count"
    )
    assert len(forecasts) == 28 and all(0 <= count <= 1.01 for (count,) in forecasts)


def test_forecast_uses_old_history_but_ignores_gap_after_outlier_date(spark):
    steady_rows = [
        {"transaction_date": DECEMBER - timedelta(days=days_ago)}
        for days_ago in range(1, 430)
    ] * 10
    old_branch_rows = [row | {"branch_id": "old"} for row in steady_rows[400:429]]

    def compute_mean_forecasts(*outlier_dates: date) -> dict[str, float]:
        rows = [
            *steady_rows,
            *old_branch_rows,
            *({"transaction_date": day} for day in outlier_dates),
        ]
        forecast_df = forecast.branch_forecasts(make_fact(spark, rows), DECEMBER)
        return dict(
            collect_tuples(forecast_df.groupBy("branch_id").avg("forecast_count"))
        )

    baseline = compute_mean_forecasts()
    assert baseline["old"] > 0 and baseline["B1"] == pytest.approx(10, rel=0.02)
    assert compute_mean_forecasts(date(1970, 1, 1), date(1, 1, 1)) == pytest.approx(
        baseline, rel=1e-3
    )


def test_confirmed_frauds_rank_above_genuine_transactions(spark, extract, job):
    reviews_df = spark.read.parquet(f"{extract}/fraud_reviews.parquet")
    labeled_df = reviews_df.where("outcome IN ('Fraud', 'Genuine')")
    scored = (
        job("transaction_anomaly_scores").join(labeled_df, "transaction_id").toPandas()
    )
    auc = compute_roc_auc((scored.outcome == "Fraud").astype(int), scored.anomaly_score)
    print("anomaly area on reviewed transactions", auc)
    assert auc > 0.6


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = Random(7)
    night_overrides = {"transaction_timestamp": NOON - timedelta(hours=10)}
    night_atm_overrides = night_overrides | {
        "account_id": "A2",
        "transaction_channel": "ATM",
    }
    normal_rows = [{"amount": rng.uniform(8, 12)} for _ in range(400)]
    normal_rows += [
        night_atm_overrides | {"amount": rng.uniform(800, 1200)} for _ in range(400)
    ]
    injected_anomalies = {
        "amount": {"amount": 1000.0},
        "hour": night_overrides,
        "channel": {"transaction_channel": "ATM"},
        "merchant": {"merchant_name": "Elsewhere"},
    }
    edge_case_row = {
        "transaction_id": None,
        "account_id": "A3",
        "amount": float("nan"),
        "currency": None,
    }
    rows = [
        *normal_rows,
        edge_case_row,
        *(
            row | {"transaction_id": reason}
            for reason, row in injected_anomalies.items()
        ),
    ]

    scored_df = anomalies.anomaly_scores(make_fact(spark, rows))
    ranked = collect_tuples(
        scored_df, "anomaly_rank", "transaction_id", "main_reason", "anomaly_score"
    )
    assert [row[0] for row in ranked] == list(range(1, len(rows) + 1))
    assert {row[1:3] for row in ranked[:4]} == {
        (reason, reason) for reason in injected_anomalies
    }
    assert np.isfinite([row[3] for row in ranked]).all()
