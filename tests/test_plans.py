"""Tests for the physical plan from raw feeds to the fact table, used by nearly every report."""

from __future__ import annotations

import re

import pytest

from tellerlake.plans import kpis
from tellerlake.plans.bank import Bank
from tests.building import get_physical_plan


@pytest.fixture
def flows_plan(spark, data_root):
    def build_plan(broadcast_threshold: str) -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        fact_df = Bank.from_extract(session, f"{data_root}/sf0.1").fact()
        return get_physical_plan(kpis.account_outflow_inflow(fact_df))

    return build_plan


def test_each_feed_is_scanned_once_with_column_pruning(flows_plan):
    schemas = re.findall(r"ReadSchema: (.*)", flows_plan("10m"))
    assert len(schemas) == 4
    assert not re.search("merchant_name|created_at|address|file_path", "".join(schemas))


def test_parent_tables_are_broadcast_when_pruned_size_is_below_threshold(flows_plan):
    plan = flows_plan("200k")
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_large_parent_tables_use_salted_join_for_skewed_account(flows_plan):
    assert re.search(r"SortMergeJoin \[account_id#\d+, \w*_salt#", flows_plan("1k"))
