"""Test that profiling limits input per task, since it holds distinct values in memory."""

from __future__ import annotations

from tellerlake import session
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import FEEDS
from tellerlake.quality.values import profile_columns
from tellerlake.sources.extract import YEAR_END
from tellerlake.sources.scratch import materialize
from tests.scale.records import make_raw_records
from tests.scale.watching import max_stage_tasks


def test_profiling_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 14, raising=False)
    raw_dfs = {
        feed: materialize(make_raw_records(spark, feed, range(60_000)))
        for feed in FEEDS
    }
    bank, profiles = Bank(raw_dfs.get, YEAR_END), []
    assert (
        max_stage_tasks(spark, lambda: profiles.extend(profile_columns(bank).collect()))
        > 30
    )
    assert (
        len(profiles) == 39
        and max(profile.distinct_count for profile in profiles) == 60_000
    )
