"""Test that no single task holds all the keys of a large load or deduplication history."""

from __future__ import annotations

import pytest

from tellerlake.sources.scratch import materialize
from tellerlake.streaming import dedup
from tellerlake.streaming.dedup import SeenKeys
from tellerlake.warehouse.layout import Warehouse
from tests.building import get_physical_plan


def make_empty_seen_keys(spark, path) -> SeenKeys:
    return SeenKeys(
        spark, str(path), f"{Warehouse.temporary(spark).namespace('silver')}.seen"
    )


def test_over_one_million_keys_are_written_by_multiple_tasks(spark, tmp_path):
    seen_keys = make_empty_seen_keys(spark, tmp_path)
    seen_keys.record(spark.range(1_000_001), "id", "1")
    assert len(spark.table(seen_keys.name).inputFiles()) == 2


def test_large_load_is_not_repartitioned_to_small_history_bucket_count(
    unhelpful_spark, tmp_path
):
    seen_keys = make_empty_seen_keys(unhelpful_spark, tmp_path)
    df = materialize(
        unhelpful_spark.range(60_000).selectExpr("id", "sha2(string(id), 512) AS k")
    )
    seen_keys.record(df.filter("id < 10"), "k", "1")
    unseen_df = seen_keys.first_unseen(df, "k", ["id"], "2")
    assert "REPARTITION_BY_NUM" not in get_physical_plan(unseen_df)
    assert tuple(unseen_df.selectExpr("count(*)", "min(id)").first()) == (59_990, 10)


@pytest.mark.parametrize("hashed_bytes", [0, 1 << 30], ids=["large load", "daily load"])
def test_key_history_in_small_files_is_not_broadcast(
    spark, tmp_path, monkeypatch, hashed_bytes
):
    monkeypatch.setattr(dedup, "MOST_HASHED_BYTES", hashed_bytes)
    seen_keys = make_empty_seen_keys(spark, tmp_path)
    df = materialize(
        spark.range(3_000).selectExpr("id", "string(nullif(id % 2000, 0)) AS k")
    )
    seen_keys.record(df.filter("id < 1000"), "k", "1")
    unseen_df = seen_keys.first_unseen(df.filter("id >= 1000"), "k", ["id"], "2")
    assert sorted(row.id for row in unseen_df.collect()) == list(range(1_000, 2_000))
    assert "Broadcast" not in get_physical_plan(unseen_df)
