"""Test that deliveries are written and loaded in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from tellerlake import session
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.extract import MID_YEAR
from tellerlake.sources.replay import DeliveryReplay
from tellerlake.sources.scratch import materialize
from tellerlake.streaming.runner import drain
from tests.scale.records import make_raw_records
from tests.scale.watching import max_stage_tasks


def test_replay_task_count_scales_with_history_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 14, raising=False)
    raw_df = materialize(make_raw_records(spark, TRANSACTIONS, range(60_000)))
    streams = []
    partition_counts = []
    assert (
        max_stage_tasks(
            spark, lambda: streams.extend(DeliveryReplay(raw_df, [MID_YEAR]))
        )
        > 20
    )
    drain(
        streams[-1],
        str(tmp_path),
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    assert sum(partition_counts) > 20


def test_replay_allows_concurrent_file_writer_per_delivery(
    spark, tmp_path, monkeypatch
):
    def parquet_spy(writer, *args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, *args)

    writer_limits = []
    row_counts = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    ingestion_expr = "timestamp(if(id % 3 = 0, '2024-08-01', '2024-06-01'))"
    raw_df = make_raw_records(
        spark, TRANSACTIONS, range(9), ingestion_date=ingestion_expr
    )
    for stream in DeliveryReplay(raw_df, [MID_YEAR]):
        drain(
            stream,
            str(tmp_path),
            lambda batch_df, _: row_counts.append(batch_df.count()),
        )
    assert row_counts == [6, 3]
    assert min(writer_limits) > len(row_counts)
