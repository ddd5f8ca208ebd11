"""Readers for a bank extract: a directory with each feed's raw history and a landing file archive.

The tables are ``raw_<feed>.parquet`` and ``landing_files.parquet``, each a file or a directory.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

# Run timestamps for jobs on an extract. Jobs that replay two runs use MID_YEAR for the first.
YEAR_END = datetime(2025, 1, 1, tzinfo=timezone.utc)
MID_YEAR = datetime(2024, 7, 1, tzinfo=timezone.utc)

# Metadata the loader adds to every raw record: row ID, source file, ingestion and update times.
LINEAGE_COLUMNS = ("file_name", "file_path", "ingestion_date", "update_date")
PROVENANCE_COLUMNS = ("row_id", *LINEAGE_COLUMNS)
ROW_ID_SCHEMA = "row_id bigint"
LINEAGE_SCHEMA = "file_name string, file_path string, ingestion_date timestamp, update_date timestamp"


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read all columns of a raw table, interpreting timestamps without a time zone as UTC."""
    path = f"{data_dir}/raw_{feed}.parquet"
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in spark.read.parquet(path).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_raw_columns(
    spark: SparkSession, data_dir: str, feed: str, columns: Iterable[str]
) -> DataFrame:
    """Read the given raw string columns plus provenance columns, without a schema inference job."""
    schema = ", ".join(
        [ROW_ID_SCHEMA, *(f"{name} string" for name in columns), LINEAGE_SCHEMA]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/raw_{feed}.parquet")


def stream_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a raw table in place as a streaming DataFrame."""
    schema = read_raw(spark, data_dir, feed).schema
    # The file stream source requires a directory or a glob. This glob also matches a single file.
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{{raw_{feed}.parquet}}")


def read_landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per landed CSV file: name, feed, modified and landed times, and full content."""
    schema = "file_name string, feed string, modified_at timestamp, landed_at timestamp"
    reader = spark.read.schema(f"{schema}, content string")
    return reader.parquet(f"{data_dir}/landing_files.parquet")
