"""Test that tables use zstd compression unless the session configures another codec."""

from __future__ import annotations

import pytest

from tellerlake.sources.tables import AppendTable, PartitionedTable


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_tables_are_written_with_zstd_by_default(spark, tmp_path, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(2).selectExpr("id", "id AS day")
    AppendTable(session, f"{tmp_path}/a").append(df, "1")
    PartitionedTable(session, f"{tmp_path}/b", "day").fill(df)
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {
        f".{chosen or 'zstd'}"
    }
