"""Test that large loads are validated like small ones without shuffling most records."""

from __future__ import annotations

from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.extract import YEAR_END
from tellerlake.streaming.dedup import SeenKeys
from tellerlake.warehouse import contents, run
from tellerlake.warehouse.layout import Warehouse
from tests.building import collect_tuples
from tests.scale.records import make_raw_records

INVALID_RECORD_OVERRIDES = {
    "transaction_id": """CASE id % 500 WHEN 0 THEN NULL WHEN 1 THEN NULL WHEN 2 THEN ''
        WHEN 3 THEN ' T9 ' WHEN 4 THEN concat('T', id + 1) ELSE concat('T', id) END""",
    "account_id": "CASE id % 500 WHEN 4 THEN 'A99' WHEN 6 THEN NULL ELSE ' A1 ' END",
    "amount": "if(id % 500 = 7, '-1', '10')",
    "transaction_type": "if(id % 500 = 8, NULL, 'Payment')",
}


def test_shuffles_only_duplicate_key_and_orphaned_records(spark, monkeypatch):
    def first_unseen_spy(seen_keys, df, *args):
        shuffled_counts.append(df.count())
        return original_first_unseen(seen_keys, df, *args)

    warehouse = Warehouse.temporary(spark)
    shuffled_counts = []
    original_first_unseen = SeenKeys.first_unseen
    parent_tables = {
        feed: warehouse.bronze(feed) for feed in TRANSACTIONS.with_ancestors[:-1]
    }
    for feed, table in parent_tables.items():
        table.append(make_raw_records(spark, feed, range(10)), "1")
    monkeypatch.setattr(run, "TASK_BYTES", 0, raising=False)
    pipeline_run = run.Run(warehouse, YEAR_END)
    bronze_table = warehouse.bronze(TRANSACTIONS)
    pipeline_run.load(
        {feed: table.stream() for feed, table in parent_tables.items()}, to_gold=()
    )
    monkeypatch.setattr(SeenKeys, "first_unseen", first_unseen_spy)
    for load_id, ids in (("1", range(500)), ("2", range(500, 1000))):
        bronze_table.append(
            make_raw_records(spark, TRANSACTIONS, ids, **INVALID_RECORD_OVERRIDES),
            load_id,
        )
        pipeline_run.load({TRANSACTIONS: bronze_table.stream()})

    duplicate_ids = {1, 5, 9, 500, 501, 502, 503, 505}
    invalid_flags = dict.fromkeys([4, 6, 7, 504, 506, 507], False) | {
        8: None,
        508: None,
    }
    expected = [
        (n, invalid_flags.get(n, True)) for n in range(1000) if n not in duplicate_ids
    ]
    assert (
        collect_tuples(
            contents.stage(warehouse, TRANSACTIONS), "row_id", "is_valid_record"
        )
        == expected
    )
    assert collect_tuples(warehouse.fact.read().groupBy("customer_id").count()) == [
        ("C1", 984)
    ]
    assert shuffled_counts == [7, 7]
