"""Test that fan-out writes to multiple tables without buffering rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tellerlake.sources.tables import AppendTable
from tellerlake.streaming.fanout import Route, fan_out
from tests.building import collect_tuples


def test_fan_out_allows_concurrent_file_writer_per_route(spark, tmp_path, monkeypatch):
    def parquet_spy(writer, *args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, *args)

    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    routes = [
        Route(F.col("id") % 2 == n, AppendTable(spark, f"{tmp_path}/{n}"))
        for n in (0, 1)
    ]
    fan_out(spark.range(4).coalesce(1), routes, "1", f"{tmp_path}/stage")
    assert [collect_tuples(route.table.read()) for route in routes] == [
        [(0,), (2,)],
        [(1,), (3,)],
    ]
    assert min(writer_limits) > len(routes)
