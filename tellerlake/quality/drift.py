"""Schema drift reports across each feed's source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.text import quoted
from tellerlake.plans.feeds import Feed
from tellerlake.sources.tables import AppendTable


def discovered_schemas(headers_df: DataFrame) -> DataFrame:
    """List each feed's header columns, their first file, and whether they were added later.

    Files are ordered by path, as in a pipeline run.
    """
    column_name = F.explode(F.array_remove(F.array_distinct("header"), ""))
    columns = headers_df.withColumn("column_name", column_name).groupBy(
        "feed", "column_name"
    )
    columns = columns.agg(
        F.count("*").alias("file_count"),
        F.min(F.struct("file_path", "file_name")).alias("first"),
    )
    first_feed_file = F.min("first").over(Window.partitionBy("feed"))
    return columns.select(
        "feed",
        "column_name",
        F.lit("string").alias("data_type"),
        "file_count",
        F.col("first.file_name").alias("first_file"),
        (F.col("first") > first_feed_file).alias("is_added"),
    )


def profile_added_columns(feed: Feed, bronze_table: AppendTable) -> DataFrame:
    """Profile each column outside the feed's declared schema, per source file."""
    map_args = [
        arg
        for source_name, stored_name in bronze_table.notes.get("columns").items()
        if source_name not in feed.columns
        for arg in (F.lit(source_name), F.col(quoted(stored_name)))
    ]
    entries = F.explode(F.create_map(*map_args).cast("map<string,string>"))
    return (
        bronze_table.read()
        .select(
            F.lit(feed.name).alias("feed"),
            "file_name",
            entries.alias("column_name", "value"),
        )
        .groupBy("feed", "column_name", "file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("filled_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
