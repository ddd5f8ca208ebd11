"""Test that finding missing parent keys avoids broadcasting parents and skew from hot keys."""

from __future__ import annotations

from tellerlake.plans import silver
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.scratch import materialize
from tests.building import get_physical_plan


def test_finds_distinct_missing_parent_keys_without_broadcast_or_join(spark):
    def materialize_keys(*keys):
        return materialize(
            spark.createDataFrame([(key,) for key in keys], "account_id string")
        )

    accounts_df = materialize_keys("A1", "A2", "", None)
    transactions_df = materialize_keys("A1", "A1", "a1", "A9", "A9", "", None, None)
    (missing_keys_df,) = silver.find_missing_parent_keys(
        TRANSACTIONS, transactions_df, lambda _: accounts_df
    )
    assert sorted((key for (key,) in missing_keys_df.collect()), key=str) == [
        "A9",
        None,
        "a1",
    ]
    assert "Broadcast" not in get_physical_plan(missing_keys_df)
    assert "Join" not in get_physical_plan(missing_keys_df)
