"""Compare Spark results with the DuckDB reference queries, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.definitions import definition

TABLES = (
    "raw_customers",
    "raw_branches",
    "raw_accounts",
    "raw_transactions",
    "landing_files",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def run_reference_query(job_name: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(definition(job_name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, allowing for float rounding from summation order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for one, other in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert one == other or all(map(_values_match, one, other)), (one, other)


def normalize_result(job_name: str, result_df: DataFrame) -> pa.Table:
    """Convert a job's result to Arrow, trimming ingested file paths to their file names."""
    if job_name.startswith(("bronze_", "ingest_file_lineage")):
        path_suffix = F.expr("right(file_path, length(file_name))")
        result_df = result_df.withColumn("file_path", path_suffix)
    return result_df.toArrow()


def assert_matches_reference(
    job_name: str, result_df: DataFrame, data_dir: str
) -> None:
    assert_same_table(
        normalize_result(job_name, result_df), run_reference_query(job_name, data_dir)
    )
