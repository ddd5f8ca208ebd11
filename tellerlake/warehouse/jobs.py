"""Pipeline jobs that process an extract in a temporary warehouse and return the stored results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.validation import QUARANTINED_AT_COLUMN, validation_columns
from tellerlake.plans import kpis
from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.plans.silver import add_missing_columns
from tellerlake.quality import drift
from tellerlake.quality.outcomes import union_feed_reports
from tellerlake.session import run_concurrently
from tellerlake.sources.extract import LINEAGE_COLUMNS, MID_YEAR, YEAR_END, read_raw
from tellerlake.sources.landing import ingested_headers
from tellerlake.sources.scratch import materialize, scratch_folder
from tellerlake.warehouse import contents, drill, erasure, repairs
from tellerlake.warehouse.backfill import (
    prepare_deliveries,
    ingest_archive,
    landing_runs,
    load_in_deliveries,
    load_in_runs,
    load_once,
    open_raw_streams,
    iter_two_runs,
)
from tellerlake.warehouse.layout import KPIS, Warehouse
from tellerlake.warehouse.refresh import compute_kpi
from tellerlake.warehouse.run import Run

RELOAD_FROM = date(2024, 3, 1)
RELOAD_THROUGH = date(2024, 3, 31)
RETENTION_CUTOFF = date(2024, 1, 1)


def _staging_columns(feed: Feed) -> list[str]:
    return ["row_id", *feed.columns, *LINEAGE_COLUMNS, *validation_columns(feed.rules)]


def _build_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    bronze_df = ingest_archive(spark, data_dir, [feed]).bronze(feed).read()
    return add_missing_columns(feed, bronze_df).select(*feed.columns, *LINEAGE_COLUMNS)


def _stage(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    staging_df = contents.stage(load_in_deliveries(spark, data_dir, feed), feed)
    return staging_df.select(_staging_columns(feed))


def _build_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    silver_df = load_in_deliveries(spark, data_dir, feed).clean(feed).read()
    return silver_df.select(
        [name for name in feed.columns if name not in feed.unpublished]
    )


def _quarantine(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    quarantined_df = load_once(spark, data_dir, feed).quarantine(feed).read()
    return quarantined_df.select(*_staging_columns(feed), QUARANTINED_AT_COLUMN)


def _build_dimension(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return load_once(spark, data_dir, feed, to_gold=[feed]).dimension(feed).read()


def _build_kpi(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = Warehouse.temporary(spark).kpi(name)
    table.replace(compute_kpi(name, Bank.from_extract(spark, data_dir).fact()))
    table.publish()
    return table.read()


def landing_to_kpis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process landing files through to the KPIs in two runs and return control totals per table."""
    warehouse = Warehouse.temporary(spark)
    for run, landing_dir in landing_runs(warehouse, data_dir, FEEDS):
        run.from_landing(landing_dir, escaped_names=True)
    return contents.control_totals(
        [*map(warehouse.bronze, FEEDS), *warehouse.main_tables()]
    )


def incremental_fact_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in two runs, validating new rows against the parents loaded so far."""
    fact_df = load_in_runs(
        spark, data_dir, TRANSACTIONS, to_gold=[TRANSACTIONS]
    ).fact.read()
    return fact_df.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "branch_id",
        "transaction_status",
        "amount",
        "transaction_date",
        "fact_loaded_at",
    )


def incremental_dimension_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members after two runs, each with its age as of load time."""
    return contents.dimension_members(
        load_in_runs(spark, data_dir, ACCOUNTS, to_gold=FEEDS)
    )


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the last transaction load, then return each record's destination."""
    warehouse, deliveries = prepare_deliveries(spark, data_dir, TRANSACTIONS)
    run = Run(warehouse, YEAR_END)
    run.load_silver(TRANSACTIONS, next(deliveries))
    drill.simulate_failure_and_restart(run, TRANSACTIONS, next(deliveries))
    return drill.get_record_destinations(warehouse, TRANSACTIONS)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a partially loaded warehouse from the full raw history and return control totals."""
    warehouse = Warehouse.temporary(spark)
    raw_streams = open_raw_streams(spark, data_dir, FEEDS)
    ingested_by_mid_year = F.col("ingestion_date") <= MID_YEAR
    initial_streams = {
        feed: stream.filter(ingested_by_mid_year)
        for feed, stream in raw_streams.items()
    }
    Run(warehouse, MID_YEAR).load(initial_streams, to_gold=[TRANSACTIONS])
    Run(warehouse, YEAR_END).full_refresh(raw_streams)
    return contents.control_totals(warehouse.main_tables())


def late_parent_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """After two runs, release and return the quarantined records whose parents arrived late."""
    return repairs.release_quarantined(
        Run(load_in_runs(spark, data_dir, TRANSACTIONS), YEAR_END)
    )


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    first: date = RELOAD_FROM,
    last: date = RELOAD_THROUGH,
) -> DataFrame:
    """Reload a fact date range the day after two runs and return totals by date and load time."""
    warehouse = load_in_runs(spark, data_dir, TRANSACTIONS, to_gold=[TRANSACTIONS])
    repairs.reload_fact_dates(
        Run(warehouse, YEAR_END), first, last, YEAR_END + timedelta(days=1)
    )
    grouped = warehouse.fact.read().groupBy("transaction_date", "fact_loaded_at")
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("total_amount")
    )


def published_fact_stream(
    spark: SparkSession,
    data_dir: str,
    first: date = RELOAD_FROM,
    last: date = RELOAD_THROUGH,
) -> DataFrame:
    """Return a fact consumer's rows after two runs and a reload: each transaction exactly once."""
    warehouse = Warehouse.temporary(spark)
    columns = [
        "transaction_id",
        "account_id",
        "transaction_type",
        "transaction_status",
        "amount",
    ]

    def consume_new_rows(write_number: int) -> None:
        received_after = F.lit(write_number).alias("received_after")
        warehouse.fact_subscription("downstream").catch_up(
            *columns, "fact_loaded_at", received_after
        )

    for write_number, run in enumerate(
        iter_two_runs(warehouse, data_dir, TRANSACTIONS, [TRANSACTIONS]), 1
    ):
        consume_new_rows(write_number)
    repairs.reload_fact_dates(run, first, last, run.now + timedelta(days=1))
    consume_new_rows(write_number + 1)
    received_df = warehouse.fact_subscription("downstream").read()
    return received_df.select(
        *columns, "transaction_date", "fact_loaded_at", "received_after"
    )


def customer_erasure_run(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Load a warehouse, erase former customers and return table row counts before and after."""
    run = Run(Warehouse.temporary(spark), YEAR_END)
    bronze_tables = {feed: run.warehouse.bronze(feed) for feed in FEEDS}
    load_tasks = [
        partial(bronze_tables[f].append, read_raw(spark, data_dir, f.name), "all")
        for f in FEEDS
    ]
    run_concurrently(spark, load_tasks)
    run.full_refresh({feed: table.stream() for feed, table in bronze_tables.items()})
    tables = [*bronze_tables.values(), *run.warehouse.main_tables()]
    before_df = contents.control_totals(tables).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    before_df = materialize(before_df)
    erasure.erase_former_customers(run, cutoff)
    after_df = contents.control_totals(tables).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before_df.join(after_df, "table_name")


def quarantine_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected records that were later corrected, and the child records they blocked."""
    bank = Bank.from_extract(spark, data_dir)
    return repairs.recover_corrections(bank, scratch_folder(spark, "corrections"))


def sql_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPIs and the account and branch quarantines, then query all six with SQL."""
    warehouse = Warehouse.temporary(spark)
    bank = Bank.from_extract(spark, data_dir)
    feeds = (ACCOUNTS, BRANCHES)
    fact_df = materialize(bank.fact().select(*kpis.FACT_INPUTS))
    write_tasks = [
        partial(warehouse.kpi(name).replace, compute_kpi(name, fact_df))
        for name in KPIS
    ]
    write_tasks += [
        partial(warehouse.quarantine(f).append, bank.quarantine(f), "all")
        for f in feeds
    ]
    run_concurrently(spark, write_tasks)
    warehouse.publish()
    return contents.published_values(warehouse, feeds)


def ingest_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record file headers on each run and report each feed's columns and which were added later."""
    warehouse = ingest_archive(spark, data_dir, FEEDS)
    return drift.discovered_schemas(
        union_feed_reports(lambda f: ingested_headers(warehouse.bronze(f)))
    )


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return CSV records with the wrong field count, which ingestion pads or truncates."""
    for run, landing_dir in landing_runs(Warehouse.temporary(spark), data_dir, FEEDS):
        malformed_df = run.set_aside_malformed(landing_dir, escaped_names=True)
    return malformed_df


def ingest_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds in two runs and profile the added columns by source file."""
    profiles = ingest_archive(spark, data_dir, FEEDS)
    profile_dfs = [
        drift.profile_added_columns(feed, profiles.bronze(feed)) for feed in FEEDS
    ]
    return reduce(DataFrame.union, profile_dfs)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer files in two runs and return all records as raw text with lineage."""
    return _build_bronze(spark, data_dir, CUSTOMERS)


def bronze_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch files in two runs and return all records as raw text with lineage."""
    return _build_bronze(spark, data_dir, BRANCHES)


def bronze_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the account files in two runs and return all records as raw text with lineage."""
    return _build_bronze(spark, data_dir, ACCOUNTS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction files in two runs and return all records as raw text with lineage."""
    return _build_bronze(spark, data_dir, TRANSACTIONS)


def silver_customers_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per customer, cleaned and flagged by four validation rules."""
    return _stage(spark, data_dir, CUSTOMERS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver customer table by upserting the first record per ID, if valid."""
    return _build_silver(spark, data_dir, CUSTOMERS)


def silver_customers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected customers with all validation flags and the first failure reason."""
    return _quarantine(spark, data_dir, CUSTOMERS)


def silver_branches_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per branch, cleaned and flagged by three validation rules."""
    return _stage(spark, data_dir, BRANCHES)


def silver_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver branch table from the first record per ID, if valid."""
    return _build_silver(spark, data_dir, BRANCHES)


def silver_branches_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected branches with all validation flags and the first failure reason."""
    return _quarantine(spark, data_dir, BRANCHES)


def silver_accounts_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per account, cleaned and flagged by six validation rules."""
    return _stage(spark, data_dir, ACCOUNTS)


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver account table from valid first records with a valid customer and branch."""
    return _build_silver(spark, data_dir, ACCOUNTS)


def silver_accounts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected accounts with all validation flags and the first failure reason."""
    return _quarantine(spark, data_dir, ACCOUNTS)


def silver_transactions_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per transaction, cleaned and flagged by six validation rules."""
    return _stage(spark, data_dir, TRANSACTIONS)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver transaction table from valid first records with a valid account."""
    return _build_silver(spark, data_dir, TRANSACTIONS)


def silver_transactions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected transactions with all validation flags and the first failure reason."""
    return _quarantine(spark, data_dir, TRANSACTIONS)


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with full names and masked contact details."""
    return _build_dimension(spark, data_dir, CUSTOMERS)


def gold_dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch dimension with location and age."""
    return _build_dimension(spark, data_dir, BRANCHES)


def gold_dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension with product, status, age and an activity flag."""
    return _build_dimension(spark, data_dir, ACCOUNTS)


def gold_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-partitioned fact table with dimension keys, date parts and status flags."""
    return load_once(spark, data_dir, TRANSACTIONS, to_gold=[TRANSACTIONS]).fact.read()


def kpi_total_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean, maximum and minimum amount of successful transactions."""
    return _build_kpi(spark, data_dir, "kpi_total_transaction_value")


def kpi_total_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of successful transactions."""
    return _build_kpi(spark, data_dir, "kpi_total_transaction_count")


def kpi_transaction_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and value for each month of the year."""
    return _build_kpi(spark, data_dir, "kpi_transaction_by_month")


def kpi_account_outflow_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflows, outflows and transfers for each account."""
    return _build_kpi(spark, data_dir, "kpi_account_outflow_inflow")
