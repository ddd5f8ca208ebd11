"""Jobs that run individual storage steps on an extract and report the result of each."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.validation import IS_VALID_COLUMN
from tellerlake.plans import kpis
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import ACCOUNTS, ARRIVAL_ORDER, FEEDS, TRANSACTIONS
from tellerlake.quality.outcomes import union_feed_reports
from tellerlake.sources.extract import LINEAGE_COLUMNS, read_raw
from tellerlake.sources.replay import DeliveryReplay
from tellerlake.sources.scratch import materialize, scratch_folder, staged
from tellerlake.sources.tables import LOAD_ID, AppendTable
from tellerlake.streaming.runner import drain
from tellerlake.warehouse import contents
from tellerlake.warehouse.backfill import (
    RUN_TIMES,
    ingest_archive,
    landing_runs,
    load_once,
)
from tellerlake.warehouse.layout import Warehouse


def _append_in_runs(
    df: DataFrame, table: AppendTable | None = None
) -> Iterator[AppendTable]:
    """Stream rows into a table (unnamed by default) in two runs, yielding it after each run."""
    table = table or AppendTable(
        df.sparkSession, scratch_folder(df.sparkSession, "appended")
    )
    for stream in DeliveryReplay(df, RUN_TIMES[:-1]):
        drain(stream, f"{table.path}/progress", table.append)
        yield table


def _summarize_run(df: DataFrame, run: int) -> DataFrame:
    return df.selectExpr(
        f"{run} AS run",
        "count(*) AS row_count",
        "max(ingestion_date) AS last_ingested_at",
    )


def ingest_csv_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty files and the records ingested per feed in each of two runs."""
    warehouse = ingest_archive(spark, data_dir, FEEDS)
    bronze_df = union_feed_reports(
        lambda feed: warehouse.bronze(feed).read().select("ingestion_date", "file_name")
    )
    return bronze_df.groupBy("feed", "ingestion_date").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("row_count"),
    )


def ingest_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested file's path, load time, modification time and record count."""
    warehouse = ingest_archive(spark, data_dir, FEEDS)
    lineage_df = union_feed_reports(
        lambda feed: warehouse.bronze(feed).read().select(*LINEAGE_COLUMNS)
    )
    return lineage_df.groupBy("feed", *LINEAGE_COLUMNS).agg(
        F.count("*").alias("row_count")
    )


def sink_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw accounts into a catalog table in two runs and count the rows per load."""
    bronze_table = Warehouse.temporary(spark).bronze(ACCOUNTS)
    for table in _append_in_runs(
        read_raw(spark, data_dir, ACCOUNTS.name), bronze_table
    ):
        table.publish()
    load_id = F.regexp_extract("_metadata.file_path", f"{LOAD_ID}=([^/]+)", 1).alias(
        LOAD_ID
    )
    return (
        spark.table(bronze_table.name)
        .groupBy(load_id)
        .agg(F.count("*").alias("row_count"))
    )


def scan_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a full snapshot of the raw accounts table after each append run."""
    tables = _append_in_runs(read_raw(spark, data_dir, ACCOUNTS.name))
    # Spark treats two scans of a path in one plan as identical, so materialize each immediately.
    summaries = [
        materialize(_summarize_run(table.read(), run))
        for run, table in enumerate(tables, 1)
    ]
    return reduce(DataFrame.union, summaries)


def scan_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new rows a streaming read of the raw accounts table receives after each run."""
    summary_table = AppendTable(spark, scratch_folder(spark, "received"))
    for run, table in enumerate(
        _append_in_runs(read_raw(spark, data_dir, ACCOUNTS.name)), 1
    ):

        def append_summary(batch_df: DataFrame, load_id: str, run: int = run) -> None:
            summary_table.append(_summarize_run(batch_df, run), load_id)

        drain(table.stream(), f"{summary_table.path}/progress", append_summary)
    return summary_table.read()


def sink_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fact rows into a date-partitioned catalog table in two runs and count them by date."""
    table = Warehouse.temporary(spark).fact
    fact_df = Bank.from_extract(spark, data_dir).fact(keep=["ingestion_date"])
    for stream in DeliveryReplay(fact_df, RUN_TIMES[:-1]):
        write_batch = partial(table.add, keys=[TRANSACTIONS.key])
        drain(stream.drop("ingestion_date"), f"{table.path}/progress", write_batch)
        table.publish()
    return (
        spark.table(table.name)
        .groupBy("transaction_date")
        .agg(F.count("*").alias("row_count"))
    )


def sink_materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly KPI view after each of two fact loads and return its final contents."""
    fact_df = Bank.from_extract(spark, data_dir).fact(keep=["ingestion_date"])
    view = Warehouse.temporary(spark).kpi("kpi_transaction_by_month")
    for table in _append_in_runs(fact_df.select(*kpis.FACT_INPUTS, "ingestion_date")):
        view.replace(kpis.transaction_by_month(kpis.monthly_summary(table.read())))
    return view.read()


def view_staging_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that one load routes to the clean, quarantine and undecided tables."""
    staging_df = contents.stage(load_once(spark, data_dir, ACCOUNTS), ACCOUNTS)
    return staging_df.groupBy(IS_VALID_COLUMN).agg(F.count("*").alias("row_count"))


def sql_query_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per reason in the published account quarantine table using SQL."""
    table = load_once(spark, data_dir, ACCOUNTS).quarantine(ACCOUNTS).name
    return spark.sql(
        f"SELECT quarantine_reason, count(*) AS row_count FROM {table} GROUP BY 1"
    )


def stream_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions across two streaming runs, keeping the first record per ID."""
    key = TRANSACTIONS.key
    seen_keys = Warehouse.temporary(spark).seen_keys(TRANSACTIONS)
    deduplicated_table = AppendTable(spark, scratch_folder(spark, "first-records"))

    def deduplicate_batch(batch_df: DataFrame, load_id: str) -> None:
        with staged(
            spark, seen_keys.first_unseen(batch_df, key, ARRIVAL_ORDER, load_id)
        ) as new_df:
            deduplicated_table.append(new_df, load_id)
            seen_keys.record(new_df, key, load_id)

    raw_df = read_raw(spark, data_dir, TRANSACTIONS.name).select(
        key, "row_id", "ingestion_date"
    )
    for stream in DeliveryReplay(raw_df, RUN_TIMES[:-1]):
        cleaned_df = stream.withColumn(key, TRANSACTIONS.cleaned[key])
        drain(cleaned_df, f"{deduplicated_table.path}/progress", deduplicate_batch)
    return deduplicated_table.read()


def pipeline_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly KPI after two incremental runs and a third with no new landing files."""
    warehouse = Warehouse.temporary(spark)
    for run, landing in landing_runs(warehouse, data_dir, FEEDS):
        run.from_landing(landing, escaped_names=True)
    run.from_landing(landing, escaped_names=True)
    return spark.table(warehouse.kpi("kpi_transaction_by_month").name)
