"""Rerun and failure recovery tests for table storage, ingestion and keyed state."""

from __future__ import annotations

import gzip
import os
import re
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS
from tellerlake.sources import catalog
from tellerlake.sources.extract import MID_YEAR, YEAR_END
from tellerlake.sources.landing import LandingFolder, extend_column_mapping
from tellerlake.sources.scratch import materialize, staged
from tellerlake.sources.tables import (
    LOAD_ID,
    AppendTable,
    PartitionedTable,
    SnapshotTable,
)
from tellerlake.streaming import dedup
from tellerlake.streaming.dedup import SeenKeys
from tellerlake.streaming.subscription import Subscription
from tellerlake.streaming.upsert import KeyedTable
from tellerlake.warehouse import refresh
from tellerlake.warehouse.layout import Warehouse
from tellerlake.warehouse.run import Run
from tests.building import NOON, make_fact, make_df, get_physical_plan, collect_tuples

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_scratch_files_use_checkpoint_dir(spark):
    (materialized_path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in materialized_path
    with staged(spark, spark.range(1).coalesce(1)) as staged_df:
        (staged_path,) = staged_df.inputFiles()
    assert not os.path.exists(staged_path.removeprefix("file://"))


def test_append_overwrites_same_load_id_and_evolves_schema(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_df(spark, "a int", [(1,)]), "one")
    table.append(make_df(spark, "a int", [(2,)]), "two")
    table.append(make_df(spark, "b string, a int", [("new", 3)]), "two")
    assert collect_tuples(table.read()) == [(1, None), (3, "new")]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for size in (1, 2, 3):
        table.replace(spark.range(size))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(2).selectExpr("if(id = 1, raise_error('broken'), id) AS id")
        )
    assert table.read().count() == 3


def test_retry_completes_partially_committed_load_without_duplicates(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "day")
    df = make_df(
        spark, "id string, day date", [(None, MONDAY), ("b", TUESDAY), ("c", FRIDAY)]
    )
    table.add(df, "one", ["id"])
    # Simulate a crash mid-commit: one file is still in the attempt's temporary directory.
    pending_dir = tmp_path / "data/_temporary/1/task_202401010000_0001_m_000000"
    pending_dir.mkdir(parents=True)
    (tmp_path / f"data/day={FRIDAY}").rename(pending_dir / f"day={FRIDAY}")
    table.notes.set(finished=None)

    table.add(df, "one", ["id"])
    table.add(df, "one", ["id"])
    assert collect_tuples(table.read()) == collect_tuples(df)


def test_next_write_completes_interrupted_rewrite(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), "day")
    table.fill(
        make_df(spark, "n int, day date", [(1, MONDAY), (2, TUESDAY), (3, FRIDAY)])
    )
    unaffected_files = list_parquet_files(tmp_path / f"data/day={FRIDAY}")

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(table, "_write", lambda *_: 1 / 0)
        updated_df = table.read().filter("n = 1").selectExpr("n + 10 AS n", "day")
        table.rewrite([str(MONDAY), str(TUESDAY)], updated_df)
    table.add(make_df(spark, "n int, day date", [(4, MONDAY)]), "later", ["n"])

    assert collect_tuples(table.read()) == [(3, FRIDAY), (4, MONDAY), (11, MONDAY)]
    assert list_parquet_files(tmp_path / f"data/day={FRIDAY}") == unaffected_files


def test_publish_does_not_replace_externally_created_table(spark, tmp_path):
    table = Warehouse(spark, "shared", str(tmp_path)).kpi("kpi_transaction_by_month")
    spark.range(5).write.saveAsTable(table.name)
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="made elsewhere"):
        table.publish()
    assert spark.table(table.name).count() == 5


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_upsert_keeps_highest_sequence_regardless_of_batch_order(
    spark, tmp_path, order
):
    batches = [
        [(1, 5, "kept"), (2, 5, "replaced"), (None, 1, "old")],
        [(1, 4, "stale"), (2, 6, None), (3, 1, "inserted"), (None, 2, "new")],
    ]
    for batch_index in (*order, order[0]):
        table = KeyedTable(spark, str(tmp_path), ["id"], ["seq"], omit=["seq"])
        table.upsert(
            make_df(spark, "id int, seq int, note string", batches[batch_index])
        )
    assert collect_tuples(table.read()) == [
        (None, "new"),
        (1, "kept"),
        (2, None),
        (3, "inserted"),
    ]


def test_upsert_moves_row_to_new_partition_without_rewriting_others(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["seq"], partition_by="day")
    table.upsert(
        make_df(spark, "id int, seq int, day date", [(1, 1, MONDAY), (2, 1, FRIDAY)])
    )
    unaffected_files = list_parquet_files(tmp_path / f"data/day={FRIDAY}")
    table.upsert(
        make_df(spark, "id int, seq int, day date, extra int", [(1, 2, TUESDAY, 9)])
    )
    assert collect_tuples(table.read()) == [(1, 2, TUESDAY, 9), (2, 1, FRIDAY, None)]
    assert list_parquet_files(tmp_path / f"data/day={FRIDAY}") == unaffected_files


def test_inserts_preserve_existing_files_and_updates_are_written_once(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["seq"])
    written_row_counts = []
    table.upsert(spark.range(2000).selectExpr("id", "1 AS seq"))
    initial_files = list_parquet_files(tmp_path)
    table.upsert(spark.range(1990, 2020).selectExpr("id", "1 AS seq"))
    assert initial_files < list_parquet_files(tmp_path)

    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda *args: written_row_counts.append(args[0].count())
        or original_write(*args),
    )
    table.upsert(spark.range(2010, 2011).selectExpr("id", "2 AS seq"))
    assert (
        initial_files < list_parquet_files(tmp_path)
        and len(written_row_counts) == 1
        and written_row_counts[0] <= 20
    )
    assert collect_tuples(table.read().groupBy("seq").count()) == [(1, 2019), (2, 1)]


def test_upsert_retry_recovers_from_crash_mid_commit(spark, tmp_path):
    schema = "id int, seq int, day date"
    table = KeyedTable(spark, str(tmp_path), ["id"], ["seq"], partition_by="day")
    # Key 1 is in both its old (Monday) and new (Tuesday) partitions; Friday is still in staging.
    rows = [
        (1, 1, MONDAY),
        (1, 2, TUESDAY),
        (2, 2, TUESDAY),
        (3, 2, FRIDAY),
        (4, 1, FRIDAY),
    ]
    table.fill(make_df(spark, schema, rows))
    (tmp_path / "data/.spark-staging-1").mkdir()
    (tmp_path / f"data/day={FRIDAY}").rename(
        tmp_path / f"data/.spark-staging-1/day={FRIDAY}"
    )
    table.notes.set(overwriting=[str(day) for day in (MONDAY, TUESDAY, FRIDAY)])

    table.upsert(make_df(spark, schema, rows[1:4]))
    assert collect_tuples(table.read()) == rows[1:]


def test_subscriber_receives_each_key_once_regardless_of_resume_time(spark, tmp_path):
    source = PartitionedTable(spark, f"{tmp_path}/source", "day")
    schema = "id int, v int, day date"
    early_subscriber, late_subscriber = (
        Subscription(source, f"{tmp_path}/{name}", ["id"]) for name in ("a", "b")
    )
    source.add(
        make_df(spark, schema, [(None, 1, MONDAY), (1, 1, FRIDAY)]), "one", ["id"]
    )
    early_subscriber.catch_up("id", "v")
    for _ in range(2):
        source.rewrite(
            [str(MONDAY)], make_df(spark, schema, [(None, 2, MONDAY), (2, 2, MONDAY)])
        )
        early_subscriber.catch_up("id", "v")
    late_subscriber.catch_up("id", "v")
    assert collect_tuples(early_subscriber.read(), "id", "v") == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]
    assert collect_tuples(late_subscriber.read(), "id", "v") == [
        (None, 2),
        (1, 1),
        (2, 2),
    ]


def test_bucket_count_scales_with_key_count_not_cluster_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedup, "KEYS_PER_BUCKET", 10)
    table_name = (
        f"{Warehouse(spark, 'growing', str(tmp_path)).namespace('silver')}.seen"
    )
    bucket_counts = []
    for load_id, id_range in (
        ("1", (0, 10)),
        ("2", (10, 15)),
        ("2", (10, 15)),
        ("3", (15, 50)),
    ):
        seen_keys = SeenKeys(spark, str(tmp_path), table_name)
        seen_keys.record(spark.range(*id_range), "id", load_id)
        bucket_counts.append(seen_keys.buckets)
    assert bucket_counts == [1, 2, 2, 8]
    assert collect_tuples(
        seen_keys.first_unseen(spark.range(51), "id", ["id"], "4")
    ) == [(50,)]


def test_load_is_scanned_once_for_deduplication_and_foreign_key_checks(
    unhelpful_spark, tmp_path
):
    spark = unhelpful_spark
    rows_scanned = unhelpful_spark.sparkContext.accumulator(0)
    run = Run(Warehouse(spark, "once", str(tmp_path)), YEAR_END)
    for parent in (CUSTOMERS, BRANCHES):
        run.warehouse.clean(parent)._create(
            make_df(spark, f"{parent.key} string", []).schema
        )
    counting_udf = F.udf(lambda key: rows_scanned.add(1) or key).asNondeterministic()
    bronze_table = run.warehouse.bronze(ACCOUNTS)
    for load_id in ("1", "2"):
        bronze_table.append(
            spark.range(3).selectExpr("id AS row_id", "string(id) AS account_id"),
            load_id,
        )
        stream = bronze_table.stream().withColumn(
            "account_id", counting_udf("account_id")
        )
        run.load_silver(ACCOUNTS, stream, ["row_id"])
    assert rows_scanned.value == 6


def test_seen_keys_survive_catalog_loss_and_are_not_shuffled(unhelpful_spark, tmp_path):
    spark = unhelpful_spark
    table_name = f"{Warehouse(spark, 'keys', str(tmp_path)).namespace('silver')}.seen"
    previous_df = make_df(spark, "k string", [(None,), ("a",)])
    SeenKeys(spark, str(tmp_path), table_name, buckets=3).record(previous_df, "k", "1")
    spark.sql(f"DROP TABLE {table_name}")

    seen_keys = SeenKeys(spark, str(tmp_path), table_name)
    incoming_df = make_df(
        spark, "k string, n int", [(None, 1), ("", 3), ("", 2), ("a", 4)]
    )
    unseen_df = seen_keys.first_unseen(incoming_df, "k", ["n"], "2")
    plan_above_join, _, plan_below_join = get_physical_plan(unseen_df).partition(
        "LeftSemi"
    )
    assert "Exchange" not in plan_above_join.partition("Window")[0]
    assert "Exchange" not in plan_below_join.partition("FileScan")[0]
    assert collect_tuples(unseen_df) == [("", 2)]
    assert seen_keys.first_unseen(incoming_df, "k", ["n"], "1").count() == 3


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in", LandingFolder(
        f"{tmp_path}/in", AppendTable(spark, f"{tmp_path}/raw")
    )


def test_ingest_reads_files_once_and_maps_columns_by_header(landing):
    landing_dir, source = landing
    source.ingest(MID_YEAR)
    assert source.table.read().isEmpty()
    (landing_dir / "first.csv").write_bytes(
        b'\xef\xbb\xbfid,name\r\n1," a, \\"b\\" "\r\n\r\n#2\r\n'
    )
    source.ingest(MID_YEAR)
    (landing_dir / "back fill+.csv").write_text('name,tier,id\n"",03,#3,surplus\n,,')
    os.utime(landing_dir / "back fill+.csv", (1e9, 1e9))
    (landing_dir / "empty.csv").touch()
    source.ingest(YEAR_END)
    source.ingest(YEAR_END)

    columns = ("row_id", "id", "name", "tier", "file_name", "ingestion_date")
    assert collect_tuples(source.table.read(), *columns) == [
        (0, "1", ' a, "b" ', None, "first.csv", MID_YEAR),
        (1, "#2", None, None, "first.csv", MID_YEAR),
        (2, "#3", None, "03", "back fill+.csv", YEAR_END),
        (3, None, None, None, "back fill+.csv", YEAR_END),
    ]


def test_ingest_splits_large_file_and_preserves_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "n,text\n" + "".join(f"{n},n\n" for n in range(5000))
    )
    (tmp_path / "in/b.csv.gz").write_bytes(
        gzip.compress(f"text,n\n{'x' * 70_000},5000".encode())
    )
    table = AppendTable(session, f"{tmp_path}/raw")
    LandingFolder(f"{tmp_path}/in", table).ingest(YEAR_END)

    assert len(list_parquet_files(tmp_path / "raw")) > 5
    assert collect_tuples(table.read(), "row_id", "n") == [
        (n, str(n)) for n in range(5001)
    ]
    assert table.read().selectExpr("max(length(text))").first()[0] == 70_000


def test_ingest_retry_assigns_same_row_ids(landing, monkeypatch):
    landing_dir, source = landing
    (landing_dir / "a.csv").write_text("n\n1\n2\n")
    original_append = source.table.append
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(
            source.table, "append", lambda *args: original_append(*args) or 1 / 0
        )
        source.ingest(MID_YEAR)
    (landing_dir / "b.csv").write_text("n\n3\n")
    source.ingest(MID_YEAR)
    assert collect_tuples(source.table.read(), "row_id", "n") == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
    ]


def test_non_csv_and_hidden_files_are_skipped_and_reported(landing):
    landing_dir, source = landing
    (landing_dir / "may/_drafts").mkdir(parents=True)
    skipped_files = [
        ".3.csv",
        "_2.csv",
        "manifest.json",
        "may/4.csv.tmp",
        "may/_drafts/5.csv",
    ]
    for name in ("1.csv", "may/6.CSV", *skipped_files):
        (landing_dir / name).write_text(f"name\n{name}")
    source.ingest(YEAR_END)
    assert collect_tuples(source.table.read(), "name") == [("1.csv",), ("may/6.CSV",)]
    assert source.passed_over() == [f"{landing_dir}/{name}" for name in skipped_files]


def test_malformed_records_keep_line_numbers_across_splits_and_blank_lines(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "in").mkdir()
    lines = ["a,b", "short", "", " ", '"x,y",z', *["1,2", ""] * 3000, ' a,"",']
    (tmp_path / "in/a.csv").write_bytes("\r\n".join(lines).encode())
    malformed_table = AppendTable(session, f"{tmp_path}/malformed")
    for _ in range(2):
        LandingFolder(f"{tmp_path}/in", malformed_table).set_aside_malformed(
            malformed_table
        )
    expected = [("a.csv", 2, 2, 1, "short"), ("a.csv", 6006, 2, 3, ' a,"",')]
    assert collect_tuples(malformed_table.read()) == expected


def test_colliding_headers_map_to_unique_column_names():
    mapping = extend_column_mapping(
        {"a": "a"}, ["A", "Email", "email", "", "row_id", "a"], ["email"]
    )
    suffixed_columns = {"A": "A_2", "Email": "Email_2", "row_id": "row_id_2"}
    assert mapping == {"a": "a", "email": "email"} | suffixed_columns


def test_kpis_aggregate_each_load_once_and_recompute_after_rewrite(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, "folding", str(tmp_path))

    def load_transaction(load_id: int, amount: float) -> None:
        df = make_fact(spark, [{"transaction_id": f"T{load_id}", "amount": amount}])
        warehouse.fact.add(
            df.withColumn(LOAD_ID, F.lit(str(load_id))),
            str(load_id),
            ["transaction_id"],
        )

    def refresh_and_collect_kpis() -> list[tuple]:
        refresh.refresh_kpis(warehouse)
        kpi_names = ("kpi_total_transaction_value", "kpi_account_outflow_inflow")
        return [
            row
            for name in kpi_names
            for row in collect_tuples(warehouse.kpi(name).read())
        ]

    load_transaction(1, 10.0)
    assert refresh_and_collect_kpis() == [(10, 10, 10, 10), ("A1", 0, 10, 0)]
    load_transaction(2, 30.0)
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setitem(
            refresh.SUMMARY_KPIS, "kpi_total_transaction_value", lambda _: 1 / 0
        )
        refresh_and_collect_kpis()
    assert refresh_and_collect_kpis() == [(40, 20, 30, 10), ("A1", 0, 40, 0)]
    warehouse.fact.rewrite([str(NOON.date())], make_fact(spark, [{"amount": 5.0}]))
    load_transaction(3, 1.0)
    assert refresh_and_collect_kpis() == [(6, 3, 5, 1), ("A1", 0, 6, 0)]


def test_incremental_load_aggregates_and_registers_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, "dated", str(tmp_path))
    aggregate_dfs = []

    def load_and_publish(load_id: int, day: date) -> None:
        df = make_fact(
            spark, [{"transaction_id": f"T{load_id}", "transaction_date": day}]
        )
        warehouse.fact.add(
            df.withColumn(LOAD_ID, F.lit(str(load_id))),
            str(load_id),
            ["transaction_id"],
        )
        refresh.refresh_kpis(warehouse)
        warehouse.fact.publish()

    load_and_publish(1, MONDAY)
    original_aggregate = refresh._folded
    monkeypatch.setattr(
        refresh,
        "_folded",
        lambda *args: aggregate_dfs.append(df := original_aggregate(*args)) or df,
    )
    monkeypatch.setattr(catalog, "find_partitions", None)
    load_and_publish(2, FRIDAY)
    monkeypatch.setattr(catalog, "add_partitions", None)
    warehouse.fact.publish()

    assert len(aggregate_dfs) == 2 and spark.table(warehouse.fact.name).count() == 2
    for df in aggregate_dfs:
        assert re.search(
            r"PartitionFilters: \[[^]]*transaction_date", get_physical_plan(df)
        )
        assert not any(str(MONDAY) in file for file in df.inputFiles())
