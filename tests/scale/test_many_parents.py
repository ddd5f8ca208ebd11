"""Test that parent keys are broadcast only up to a key count limit, even for small files."""

from __future__ import annotations

import re

import pytest

from tellerlake.operators import joins
from tellerlake.plans.feeds import ACCOUNTS, TRANSACTIONS
from tellerlake.sources.extract import YEAR_END
from tellerlake.warehouse import contents, run
from tellerlake.warehouse.layout import Warehouse
from tests.building import get_physical_plan, collect_tuples
from tests.scale.records import make_raw_records

# Half of the records reference the same account; the rest have an unknown or null account ID.
ACCOUNT_ID_EXPR = "CASE id % 4 WHEN 0 THEN 'A99' WHEN 1 THEN NULL ELSE 'A1' END"


@pytest.mark.parametrize(
    ("task_bytes", "most_keys", "join"),
    [
        (0, 9, "SortMergeJoin"),
        (1 << 30, 9, "SortMergeJoin"),
        (1 << 30, 10, "BroadcastHashJoin"),
    ],
    ids=["large load", "daily load", "few parents"],
)
def test_parent_key_count_determines_join_strategy(
    spark, monkeypatch, task_bytes, most_keys, join
):
    def fan_out_spy(stage_df, *args):
        join_strategies.update(
            re.findall(r"(\w+Join) \[account_id#", get_physical_plan(stage_df))
        )
        original_fan_out(stage_df, *args)

    warehouse = Warehouse.temporary(spark)
    join_strategies = set()
    original_fan_out = run.fan_out
    monkeypatch.setattr(run, "fan_out", fan_out_spy)
    monkeypatch.setattr(run, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", most_keys, raising=False)
    warehouse.accepted(ACCOUNTS).append(
        make_raw_records(spark, ACCOUNTS, range(10)), "1"
    )
    bronze_table = warehouse.bronze(TRANSACTIONS)
    bronze_table.append(
        make_raw_records(spark, TRANSACTIONS, range(2_000), account_id=ACCOUNT_ID_EXPR),
        "1",
    )
    run.Run(warehouse, YEAR_END).load_silver(TRANSACTIONS, bronze_table.stream())

    flags = collect_tuples(
        contents.stage(warehouse, TRANSACTIONS), "row_id", "is_valid_account"
    )
    assert flags == [(n, n % 4 > 1) for n in range(2_000)]
    assert join_strategies == {join}
