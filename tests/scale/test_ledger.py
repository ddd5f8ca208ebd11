"""Test that task count scales with account-months, even though the accounts input is small."""

from __future__ import annotations

import pytest

from tellerlake.analytics import balances
from tests.building import make_fact, collect_tuples


@pytest.fixture
def books(spark, monkeypatch):
    monkeypatch.setattr(balances, "PERIODS_PER_TASK", 100, raising=False)
    accounts_df = spark.range(100).selectExpr(
        "concat('A', id) AS account_id", "1D AS interest_rate"
    )
    return make_fact(spark, [{"transaction_type": "Deposit"}] * 2), accounts_df, 2024


def test_interest_accrual_partitions_scale_with_account_months(books):
    accruals_df = balances.interest_accruals(*books)
    assert accruals_df.rdd.getNumPartitions() >= 12
    assert collect_tuples(accruals_df.groupBy("min_balance").count()) == [
        (0, 1193),
        (20, 7),
    ]


def test_statement_partitions_scale_with_account_months(books):
    statements_df = balances.monthly_statements(*books)
    assert statements_df.rdd.getNumPartitions() >= 12
    counts_df = statements_df.groupBy("closing_balance", "posting_count").count()
    assert collect_tuples(counts_df) == [(0, 0, 1193), (20, 0, 6), (20, 2, 1)]
