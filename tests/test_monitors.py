"""Test how late-arriving data updates previously stored results."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from tellerlake.sources.tables import AppendTable, PartitionedTable
from tellerlake.streaming import monitors, revisions, runner
from tellerlake.streaming.history import Scd2History
from tests.building import NOON, make_fact, make_df, collect_tuples


def make_transaction_at_minute(
    minutes: float, status: str = "Completed", **values
) -> dict:
    event_time = NOON + timedelta(minutes=minutes)
    row = {"transaction_timestamp": event_time, "transaction_status": status}
    return {"transaction_id": f"{status[0]}{minutes}"} | row | values


def follow(
    spark, base_dir, monitor_cls, batches: list[list[dict]], *columns: str
) -> Iterator[list]:
    """Process each batch with a new monitor instance and yield the stored result."""
    source_table = AppendTable(spark, f"{base_dir}/inbox")
    for batch_id, rows in enumerate(batches):
        source_table.append(make_fact(spark, rows), str(batch_id))
        monitor = monitor_cls(spark, f"{base_dir}/monitor")
        monitor.follow(source_table.stream())
        yield collect_tuples(monitor.read(), *columns)


def test_late_row_merges_two_sessions(spark, tmp_path):
    system_transaction = make_transaction_at_minute(30.5, transaction_channel="System")
    batches = [
        [
            make_transaction_at_minute(0),
            system_transaction,
            make_transaction_at_minute(60, "Failed"),
            make_transaction_at_minute(90.01),
        ],
        [make_transaction_at_minute(30)],
    ]
    columns = ("transaction_count", "failed_count", "completed_value")
    initial_sessions, merged_sessions = follow(
        spark, tmp_path, monitors.AccountSessions, batches, *columns
    )
    assert initial_sessions == [(1, 0, 10), (1, 0, 10), (1, 1, 0)]
    assert merged_sessions == [(1, 0, 10), (3, 1, 20)]


def test_late_rows_extend_close_and_retract_failure_streak(spark, tmp_path):
    batches = [
        [make_transaction_at_minute(n, "Failed") for n in (2, 3, 4)],
        [make_transaction_at_minute(1, "Failed")],
        [make_transaction_at_minute(9)],
        [make_transaction_at_minute(2.5)],
    ]
    columns = ("first_transaction_id", "failure_count", "is_open")
    alerts = list(follow(spark, tmp_path, monitors.FailureStreaks, batches, *columns))
    assert alerts == [[("F2", 3, True)], [("F1", 4, True)], [("F1", 4, False)], []]


def test_streaks_handle_timestamp_ties_and_late_rows_across_batches(spark, tmp_path):
    rng = Random(5)
    statuses = ["Failed", "Failed", "Completed"]
    rows = [
        make_transaction_at_minute(
            n % 30 // 3,
            rng.choice(statuses),
            account_id=f"{n // 30}",
            transaction_id=f"T{n:04}",
        )
        for n in range(1200)
    ]
    batches = [[], [], []]
    for n, row in enumerate(rows):
        batches[rng.randrange(3) if rng.random() < 0.05 else n % 30 // 10].append(row)
    runs = groupby(rows, lambda row: (row["account_id"], row["transaction_status"]))
    failure_runs = [
        [row["transaction_id"] for row in run] for key, run in runs if "Failed" in key
    ]
    expected = [
        (ids[0], len(ids), int(ids[-1][1:]) % 30 == 29)
        for ids in failure_runs
        if len(ids) > 2
    ]

    columns = ("first_transaction_id", "failure_count", "is_open")
    *_, alerts = follow(spark, tmp_path, monitors.FailureStreaks, batches, *columns)
    assert alerts == expected


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (monitors.FailureStreaks, "failure_count", 3),
        (monitors.ReversalMatches, "is_matched", True),
    ],
)
def test_on_time_batch_does_not_scan_old_partitions(
    spark, tmp_path, monkeypatch, kind, column, expected
):
    year_minutes = 365 * 24 * 60
    shared_ref = {"reference_number": "R1"}
    scanned_paths = []
    batches = [
        [
            make_transaction_at_minute(-year_minutes, **shared_ref),
            make_transaction_at_minute(1 - year_minutes, "Failed"),
            make_transaction_at_minute(2 - year_minutes, "Failed"),
        ],
        [
            make_transaction_at_minute(0, "Failed"),
            make_transaction_at_minute(1, **shared_ref),
            make_transaction_at_minute(2, "Reversed", **shared_ref),
        ],
    ]
    source_table = AppendTable(spark, f"{tmp_path}/inbox")
    monitor = kind(spark, f"{tmp_path}/monitor")
    next(follow(spark, tmp_path, kind, batches[:1]))
    (old_partition,) = tmp_path.glob("monitor/*/data/period=*")

    source_table.append(make_fact(spark, batches[1]), "1")
    original_scan = PartitionedTable._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedTable,
            "_scan",
            lambda *args: scanned_paths.extend(args[1:]) or original_scan(*args),
        )
        monitor.follow(source_table.stream())
    assert scanned_paths and all(
        "period=" in path and old_partition.name not in path for path in scanned_paths
    )
    assert collect_tuples(monitor.read(), column) == [(expected,)]


def test_changelog_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "LOGGED_LOADS", 2)
    table = revisions.ChangelogTable(spark, str(tmp_path), order_by="key")
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        old_df = table.before(str(batch_id), lambda df: df.filter("key IS NULL"))
        new_df = make_df(
            spark, "key int, load int", [(None, batch_id), (batch_id, batch_id)]
        )
        table.revise(str(batch_id), old_df, new_df)
    assert collect_tuples(table.read()) == [
        (None, 4),
        *((batch_id, batch_id) for batch_id in range(5)),
    ]
    assert len(list(tmp_path.glob("log/*"))) == 2 and table.stored().count() == 5


def test_reversal_matches_late_arriving_originals(spark, tmp_path):
    week_minutes = 7 * 24 * 60
    shared_ref = {"reference_number": "R1"}
    batches = [
        [
            make_transaction_at_minute(0, "Reversed", **shared_ref),
            make_transaction_at_minute(1, "Reversed", reference_number=""),
        ],
        [
            make_transaction_at_minute(0, **shared_ref),
            make_transaction_at_minute(-week_minutes, **shared_ref),
            make_transaction_at_minute(-week_minutes - 0.01, **shared_ref),
            make_transaction_at_minute(0.5, reference_number=""),
        ],
    ]
    columns = ("reversal_id", "is_matched", "seconds_to_reversal")
    unmatched, matched = follow(
        spark, tmp_path, monitors.ReversalMatches, batches, *columns
    )
    assert unmatched == [("R0", False, None), ("R1", False, None)]
    assert matched == [
        ("R0", True, 0),
        ("R0", True, week_minutes * 60),
        ("R1", False, None),
    ]


@pytest.mark.parametrize(
    ("kind", "count", "expected"),
    [
        (monitors.AccountFlows, "sum(transaction_count)", 6),
        (monitors.ChannelWindows, "sum(transaction_count)", 24),
        (monitors.AccountSessions, "sum(transaction_count)", 6),
        (monitors.FailureStreaks, "sum(failure_count)", 4),
        (monitors.ReversalMatches, "count(*)", 1),
    ],
)
def test_batch_replay_is_idempotent_after_post_write_crash(
    spark, tmp_path, monkeypatch, kind, count, expected
):
    shared_ref = {"reference_number": "R1"}
    source_table = AppendTable(spark, f"{tmp_path}/inbox")
    monitor = kind(spark, f"{tmp_path}/monitor")
    source_table.append(
        make_fact(
            spark,
            [
                make_transaction_at_minute(0, **shared_ref),
                *(make_transaction_at_minute(n, "Failed") for n in (1, 2, 3)),
            ],
        ),
        "0",
    )
    monitor.follow(source_table.stream())
    source_table.append(
        make_fact(
            spark,
            [
                make_transaction_at_minute(4, "Failed"),
                make_transaction_at_minute(5, "Reversed", **shared_ref),
            ],
        ),
        "1",
    )

    def drain_and_crash(stream, checkpoint, batch_handler, *mode_args):
        runner.drain(
            stream,
            checkpoint,
            lambda *batch_args: batch_handler(*batch_args) or 1 / 0,
            *mode_args,
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(monitors, "drain", drain_and_crash)
        monitor.follow(source_table.stream())
    monitor.follow(source_table.stream())
    assert monitor.read().selectExpr(count).first()[0] == expected


def test_late_change_promotes_unchanged_record_to_new_scd2_version(spark, tmp_path):
    def day(offset: int):
        return NOON + timedelta(days=offset)

    def merge_changes(batch_id: str, *changes: tuple) -> list[tuple]:
        history = Scd2History(spark, str(tmp_path), "id", ["town"], ["seq"])
        rows = [("c", town, day(offset), seq) for town, offset, seq in changes]
        schema = "id string, town string, valid_from timestamp, seq int"
        history.merge(make_df(spark, schema, rows), batch_id)
        return collect_tuples(
            history.read(), "version", "town", "valid_from", "valid_to", "is_current"
        )

    assert merge_changes("0", ("Ash", 1, 1), ("Ash", 5, 2)) == [
        (1, "Ash", day(1), None, True)
    ]
    late_changes = [(None, 3, 4), ("Overruled", 3, 3)]
    expected = [
        (1, "Ash", day(1), day(3), False),
        (2, None, day(3), day(5), False),
        (3, "Ash", day(5), None, True),
    ]
    assert merge_changes("1", *late_changes) == expected
    assert merge_changes("1", *late_changes) == expected
