"""Erase former customers and their accounts and transactions after the retention period."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.checks import is_true
from tellerlake.names import working
from tellerlake.operators.joins import lookup
from tellerlake.operators.sieve import build_bloom_filter, sift
from tellerlake.plans.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.session import preferring, run_concurrently, small_split_settings
from tellerlake.sources.scratch import staged
from tellerlake.sources.tables import RESTATED, PartitionedTable
from tellerlake.warehouse import contents
from tellerlake.warehouse.layout import DIMENSIONS, Warehouse
from tellerlake.warehouse.refresh import FLOWS_KPI, refresh_kpis
from tellerlake.warehouse.run import Run

PII_FEEDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
ID_COLUMNS = (CUSTOMERS.key, ACCOUNTS.key)

_ID = working("erased_id")
_ROW = working("row_hash")


def find_former_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return customer and account IDs for valid customers whose accounts all closed before ``cutoff``."""
    is_expired = is_true(
        (F.col("account_status") == "Closed") & (F.col("closing_date") < cutoff)
    )
    accounts_df = contents.stage(warehouse, ACCOUNTS).select(
        *ID_COLUMNS, is_expired.alias("ended")
    )
    all_closed_df = (
        accounts_df.groupBy(CUSTOMERS.key)
        .agg(F.every("ended").alias("gone"))
        .filter("gone")
    )
    former_customers_df = all_closed_df.join(
        warehouse.clean_keys(CUSTOMERS), CUSTOMERS.key, "left_semi"
    )
    former_accounts_df = lookup(
        accounts_df,
        former_customers_df,
        [CUSTOMERS.key],
        "left_semi",
        spread_by=ACCOUNTS.key,
    )
    return former_accounts_df.select(*ID_COLUMNS)


def _erase_from_table(
    erased: DataFrame,
    prints: DataFrame,
    table: PartitionedTable,
    ids: Mapping[str, Column],
    streamed: bool = False,
) -> None:
    """Delete rows where any of ``ids`` is in ``erased``, rewriting only the affected partitions.

    ``prints`` is a Bloom filter of the erased IDs. Rows that do not match it are never shuffled.
    """

    def join_erased_ids(df: DataFrame, id_column: str, how: str) -> DataFrame:
        keyed_df = df.withColumns({_ID: ids[id_column], _ROW: F.xxhash64("*")})
        erased_ids_df = erased.select(F.col(id_column).alias(_ID)).distinct()
        return lookup(keyed_df, erased_ids_df, [_ID], how, spread_by=_ROW).drop(
            _ID, _ROW
        )

    table.recover()
    stored_df = table.stored()
    id_columns = [name for name in ids if name in stored_df.columns]
    split_candidates = partial(
        sift, values=[ids[name] for name in id_columns], prints=prints
    )
    with staged(table.spark, split_candidates(stored_df)[0]) as candidates_df:
        partition_sets = (
            table.partitions_of(join_erased_ids(candidates_df, name, "left_semi"))
            for name in id_columns
        )
        if affected_partitions := set().union(*partition_sets):
            false_positives_df = reduce(
                partial(join_erased_ids, how="left_anti"), id_columns, candidates_df
            )
            _, unmatched_df = split_candidates(table.only(affected_partitions))
            retained_df = unmatched_df.unionByName(
                false_positives_df.hint("rebalance", table.partition_by)
            )
            retained_df = (
                retained_df.withColumn(RESTATED, F.lit(True))
                if streamed
                else retained_df
            )
            table.rewrite(affected_partitions, retained_df, thinning=True)


def _erase_from_all_tables(
    warehouse: Warehouse, erased: DataFrame, prints: DataFrame
) -> None:
    erase = partial(_erase_from_table, erased, prints)
    gold_ids = {name: F.col(name) for name in ID_COLUMNS}
    gold_tables = [
        warehouse.fact,
        *(warehouse.dimension(feed) for feed in PII_FEEDS if feed in DIMENSIONS),
    ]
    tasks = [partial(erase, table, gold_ids) for table in gold_tables]
    for feed in PII_FEEDS:
        ids = {name: feed.cleaned[name] for name in ID_COLUMNS if name in feed.columns}
        feed_tables = [
            warehouse.bronze(feed),
            warehouse.quarantine(feed),
            warehouse.undecided(feed),
        ]
        feed_tables += [warehouse.clean(feed)] if feed is CUSTOMERS else []
        tasks += [partial(erase, table, ids) for table in feed_tables]
        tasks.append(partial(erase, warehouse.accepted(feed), ids, streamed=True))
    with preferring(warehouse.spark, small_split_settings()):
        run_concurrently(warehouse.spark, tasks)


def erase_former_customers(run: Run, cutoff: date) -> None:
    """Delete rows matching ``find_former_customers`` from all layers and refresh the KPIs.

    Their keys stay in the deduplication state, so redelivered records do not get past bronze.
    Monitors keep their existing counts until the next full refresh.
    """
    warehouse = run.warehouse
    erasure_list = run.warehouse.erasure_list
    # Rewritten rows are not streamed into gold, so bring gold up to date first.
    run_concurrently(
        warehouse.spark, [partial(run.load_gold, feed) for feed in PII_FEEDS]
    )
    # Erasure deletes the list's source rows, so persist it for restarts until all tables are done.
    to_erase_df = find_former_customers(warehouse, cutoff)
    erasure_list.replace(
        to_erase_df.union(erasure_list.read()) if erasure_list.exists() else to_erase_df
    )

    erased_ids_df = erasure_list.read()
    with staged(
        warehouse.spark, build_bloom_filter(*map(erased_ids_df.select, ID_COLUMNS))
    ) as bloom_filter:
        _erase_from_all_tables(warehouse, erased_ids_df, bloom_filter)
    erasure_list.clear()
    refresh_kpis(warehouse)
    # Replace again to purge the previous snapshot, which still has the erased accounts' flows.
    warehouse.kpi(FLOWS_KPI).replace(warehouse.kpi(FLOWS_KPI).read())
    warehouse.publish()
