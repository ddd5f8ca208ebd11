"""Test that full records are joined only when their key is a potential duplicate."""

from __future__ import annotations

from pyspark.sql import functions as F

from tellerlake.operators.sieve import build_bloom_filter, sift
from tellerlake.plans.bank import Bank
from tellerlake.quality import outcomes
from tellerlake.sources.extract import YEAR_END
from tellerlake.sources.scratch import materialize
from tests.building import collect_tuples
from tests.scale.records import make_raw_records


def test_bloom_filter_split_has_no_false_negatives_or_dropped_rows(spark):
    df = spark.range(100_000).selectExpr("id", "string(nullif(id, 0)) AS a", "-id AS b")
    key_dfs = df.filter("id < 20000").select("a"), df.filter("id >= 90000").select("b")
    candidates_df, unmatched_df = sift(
        df, [F.col("a"), F.col("b")], materialize(build_bloom_filter(*key_dfs))
    )
    assert unmatched_df.filter("id < 20000 OR id >= 90000").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 30_100
    assert candidates_df.columns == unmatched_df.columns == df.columns


def test_audit_joins_only_records_with_duplicate_keys(spark, monkeypatch):
    def make_raw_feed(feed):
        return make_raw_records(
            spark, feed, range(1000), **{feed.key: "if(id < 2, NULL, string(id))"}
        )

    def lookup_spy(df, *args, **kwargs):
        joined_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    joined_counts = []
    original_lookup = outcomes.lookup
    monkeypatch.setattr(outcomes, "lookup", lookup_spy)
    duplicates_df = outcomes.find_dropped_duplicates(Bank(make_raw_feed, YEAR_END))
    assert collect_tuples(duplicates_df) == [
        ("accounts", 1, None, 0, "customer_id"),
        ("branches", 1, None, 0, ""),
        ("customers", 1, None, 0, ""),
        ("transactions", 1, None, 0, "account_id"),
    ]
    assert max(joined_counts) == 2
