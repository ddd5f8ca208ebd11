"""Test that repairs scale to larger tables by increasing task count rather than task size."""

from __future__ import annotations

from datetime import date

import pytest

from tellerlake import session
from tellerlake.plans.feeds import FEEDS, TRANSACTIONS
from tellerlake.sources.extract import MID_YEAR, YEAR_END
from tellerlake.warehouse import repairs
from tellerlake.warehouse.layout import Warehouse
from tellerlake.warehouse.run import Run
from tests.building import collect_tuples
from tests.scale.records import make_raw_records
from tests.scale.watching import max_stage_tasks

# A third of the transactions are valid, a third future-dated, and a third permanently invalid.
MIXED_TRANSACTION_OVERRIDES = {
    "transaction_date": "if(id % 3 = 1, '2024-08-01', '2024-06-01')",
    "amount": "if(id % 3 = 2, '-1', '10')",
    # Keep the released records small so the remaining quarantined records drive the task count.
    "reference_number": "if(id % 3 = 1, NULL, sha2(string(id), 512))",
}


@pytest.fixture
def later_run(spark, monkeypatch) -> Run:
    warehouse = Warehouse.temporary(spark)
    for feed in FEEDS:
        ids, overrides = (
            (range(12_000), MIXED_TRANSACTION_OVERRIDES)
            if feed is TRANSACTIONS
            else (range(10), {})
        )
        warehouse.bronze(feed).append(
            make_raw_records(spark, feed, ids, **overrides), "1"
        )
    streams = {feed: warehouse.bronze(feed).stream() for feed in FEEDS}
    Run(warehouse, MID_YEAR).load(streams, to_gold=[TRANSACTIONS])
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 13)
    return Run(warehouse, YEAR_END)


def test_release_task_count_scales_with_quarantine_size(spark, later_run):
    assert max_stage_tasks(spark, lambda: repairs.release_quarantined(later_run)) > 20
    assert later_run.warehouse.clean(TRANSACTIONS).read().count() == 8_000
    assert later_run.warehouse.quarantine(TRANSACTIONS).read().count() == 4_000


def test_fact_reload_task_count_scales_with_transaction_volume(spark, later_run):
    start_date = date(2024, 6, 1)
    end_date = date(2024, 8, 1)
    assert (
        max_stage_tasks(
            spark, lambda: repairs.reload_fact_dates(later_run, start_date, end_date)
        )
        > 20
    )
    daily_counts_df = (
        later_run.warehouse.fact.read().groupBy("transaction_date").count()
    )
    assert collect_tuples(daily_counts_df) == [(start_date, 4_000), (end_date, 4_000)]
