"""Test that upserts sort changes and stored rows by key hash, which is faster than by key."""

from __future__ import annotations

import re

from tellerlake.streaming.upsert import KeyedTable
from tests.building import make_df, get_physical_plan, collect_tuples


def test_upsert_sorts_by_key_hash_independent_of_integer_width(
    unhelpful_spark, tmp_path
):
    table = KeyedTable(unhelpful_spark, str(tmp_path), ["id"], ["seq"])
    table.upsert(
        make_df(unhelpful_spark, "id long, seq int", [(None, 1), (1, 1), (2, 3)])
    )
    changes_df = make_df(
        unhelpful_spark, "id int, seq int", [(None, 2), (1, 2), (2, 2)]
    )
    leading_sort_keys = re.findall(
        r"Sort \[(\w+)", get_physical_plan(table._winners(changes_df))
    )
    assert set(leading_sort_keys) == {"tellerlake_key_hash"}
    table.upsert(changes_df)
    assert collect_tuples(table.read()) == [(None, 2), (1, 2), (2, 3)]
