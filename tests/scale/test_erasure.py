"""Test that erasure does not shuffle or stage retained rows."""

from __future__ import annotations

from datetime import date

from tellerlake.plans.feeds import ACCOUNTS, FEEDS, TRANSACTIONS
from tellerlake.sources import tables
from tellerlake.sources.extract import YEAR_END
from tellerlake.warehouse import erasure
from tellerlake.warehouse.layout import Warehouse
from tellerlake.warehouse.run import Run
from tests.building import collect_tuples
from tests.scale.records import make_raw_records

ONE_CLOSED_OVERRIDES = {
    "account_status": "if(id = 0, 'Closed', 'Active')",
    "closing_date": "if(id = 0, '2021-01-01', NULL)",
}


def test_erasure_joins_only_candidate_rows(spark, monkeypatch):
    def lookup_spy(df, *args, **kwargs):
        joined_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    warehouse = Warehouse.temporary(spark)
    joined_counts = []
    original_lookup = erasure.lookup
    for feed in FEEDS:
        ids = range(200 if feed is TRANSACTIONS else 10)
        overrides = ONE_CLOSED_OVERRIDES if feed is ACCOUNTS else {}
        warehouse.bronze(feed).append(
            make_raw_records(spark, feed, ids, **overrides), "1"
        )
    run = Run(warehouse, YEAR_END)
    run.full_refresh({feed: warehouse.bronze(feed).stream() for feed in FEEDS})
    monkeypatch.setattr(erasure, "lookup", lookup_spy)
    monkeypatch.setattr(tables, "OwnFolder", None)
    erasure.erase_former_customers(run, date(2024, 1, 1))

    layers = (
        warehouse.bronze(TRANSACTIONS),
        warehouse.clean(TRANSACTIONS),
        warehouse.fact,
    )
    assert [table.read().count() for table in layers] == [180] * 3
    assert collect_tuples(warehouse.kpi("kpi_total_transaction_count").read()) == [
        (180,)
    ]
    assert max(joined_counts) == 20
