"""Incrementally refresh the KPI tables from the fact table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.plans import kpis
from tellerlake.session import run_concurrently
from tellerlake.sources.tables import LOAD_ID, PartitionedTable, SnapshotTable
from tellerlake.warehouse.layout import Warehouse

Plan = Callable[[DataFrame], DataFrame]

FLOWS_KPI = "kpi_account_outflow_inflow"
SUMMARY_KPIS = {
    "kpi_total_transaction_value": kpis.total_transaction_value,
    "kpi_total_transaction_count": kpis.total_transaction_count,
    "kpi_transaction_by_month": kpis.transaction_by_month,
}


def compute_kpi(name: str, fact: DataFrame) -> DataFrame:
    """Compute the named KPI from the given fact rows."""
    if name == FLOWS_KPI:
        return kpis.account_outflow_inflow(fact)
    return SUMMARY_KPIS[name](kpis.monthly_summary(fact))


def refresh_kpis(warehouse: Warehouse) -> None:
    """Refresh the KPI tables that are stale relative to the fact table.

    Loads added since the last refresh are merged into the existing aggregates, reading only the
    date partitions they wrote. The fact table is scanned in full only on the first refresh and
    after any of its partitions have been rewritten.
    """
    fact = warehouse.fact
    summary = warehouse.kpi_summary
    fact.recover()
    high_water_mark = {
        "load": fact.notes.get("finished"),
        "rewrites": fact.notes.get("rewrites", 0),
    }
    high_water_mark["version"] = fact.notes.get("finished_at", 0)

    def replace_if_stale(
        table: SnapshotTable, build_df: Callable[[], DataFrame]
    ) -> None:
        if table.notes.get("covers") != high_water_mark:
            table.replace(build_df(), covers=high_water_mark)

    def refresh_aggregate(table: SnapshotTable, aggregate: Plan, combine: Plan) -> None:
        replace_if_stale(
            table, lambda: _folded(table, fact, high_water_mark, aggregate, combine)
        )

    def refresh_summary_kpi(name: str) -> None:
        replace_if_stale(
            warehouse.kpi(name), lambda: SUMMARY_KPIS[name](summary.read())
        )

    def refresh_totals() -> None:
        refresh_aggregate(summary, kpis.monthly_summary, kpis.combined_summary)
        run_concurrently(
            warehouse.spark,
            [partial(refresh_summary_kpi, name) for name in SUMMARY_KPIS],
        )

    def refresh_flows() -> None:
        refresh_aggregate(
            warehouse.kpi(FLOWS_KPI), kpis.account_outflow_inflow, kpis.combined_flows
        )

    run_concurrently(warehouse.spark, [refresh_totals, refresh_flows])


def _folded(
    table: SnapshotTable,
    fact: PartitionedTable,
    mark: dict,
    aggregate: Plan,
    combine: Plan,
) -> DataFrame:
    """Aggregate ``fact`` up to the high-water ``mark``, incrementally from ``table`` if possible."""
    previous_mark = table.notes.get("covers")
    load_id = F.col(LOAD_ID)
    # Include reloaded rows, which have no load ID, and exclude rows from uncommitted loads.
    is_committed = load_id.isNull() | (load_id <= mark["load"])
    if previous_mark is None or previous_mark["rewrites"] != mark["rewrites"]:
        return aggregate(fact.stored().filter(is_committed))
    changed_partitions_df = fact.only(fact.written_since(previous_mark["version"]))
    # Each file holds a single load, so file statistics let the scan skip older loads.
    new_rows_df = changed_partitions_df.filter(
        is_committed & (load_id > previous_mark["load"])
    )
    return combine(table.read().union(aggregate(new_rows_df)))
