"""Queries for inspecting and reconciling warehouse contents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.validation import (
    QUARANTINED_AT_COLUMN,
    REASON_COLUMN,
    IS_VALID_COLUMN,
)
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, CUSTOMERS, Feed
from tellerlake.sources.tables import LOAD_ID, Table
from tellerlake.warehouse.layout import KPIS, Warehouse

# The column in each table whose total should reconcile across layers.
CONTROL_TOTALS = {
    "silver_transactions": "amount",
    "gold_fact_transactions": "amount",
    "kpi_total_transaction_value": "total_transaction_value",
    "kpi_transaction_by_month": "total_transaction_value",
}

KPI_KEYS = {
    "kpi_account_outflow_inflow": "account_id",
    "kpi_transaction_by_month": "transaction_month",
}


def _short_name(table: Table) -> str:
    return table.name.partition(".")[2]


def control_totals(tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and, where applicable, its total amount."""

    def compute_totals(table: Table) -> DataFrame:
        name = _short_name(table)
        total_expr = (
            f"sum({CONTROL_TOTALS[name]})" if name in CONTROL_TOTALS else "double(NULL)"
        )
        return table.read().selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{total_expr} AS amount_total",
        )

    return reduce(DataFrame.union, map(compute_totals, tables))


def stage(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Union a feed's accepted, quarantined and undecided records, with their validation flags."""
    passing_flags = dict.fromkeys(
        [*(rule.flag for rule in feed.rules), IS_VALID_COLUMN], F.lit(True)
    )
    valid = warehouse.accepted(feed).stored().drop(LOAD_ID).withColumns(passing_flags)
    rejected = warehouse.quarantine(feed).read().drop(QUARANTINED_AT_COLUMN)
    undecided = warehouse.undecided(feed).read()
    return rejected.unionByName(undecided).unionByName(valid, allowMissingColumns=True)


def dimension_members(warehouse: Warehouse) -> DataFrame:
    """Return the members of all three dimensions with their stored age and load timestamp."""
    dimensions = {
        "customer": (CUSTOMERS, "int(NULL)"),
        "branch": (BRANCHES, "days_since_opening"),
        "account": (ACCOUNTS, "account_age_days"),
    }
    members = [
        warehouse.dimension(feed)
        .read()
        .selectExpr(
            f"'{name}' AS dimension",
            f"{feed.key} AS member_id",
            f"{age_expr} AS age_days",
            "dim_updated_at",
        )
        for name, (feed, age_expr) in dimensions.items()
    ]
    return reduce(DataFrame.union, members)


def published_values(
    warehouse: Warehouse, quarantine_feeds: Sequence[Feed]
) -> DataFrame:
    """Return all KPI values and quarantine reasons in long format, using SQL on the catalog."""
    queries = []
    for name in KPIS:
        table, key = warehouse.kpi(name), KPI_KEYS.get(name, "'all'")
        measures = ", ".join(column for column in table.schema().names if column != key)
        queries.append(
            f"""SELECT '{name}' AS table_name, string({key}) AS row_key, column_name,
                       double(measure) AS number_value, string(NULL) AS text_value
                FROM {table.name} UNPIVOT INCLUDE NULLS (measure FOR column_name IN ({measures}))"""
        )
    for feed in quarantine_feeds:
        table = warehouse.quarantine(feed)
        queries.append(
            f"""SELECT '{_short_name(table)}', {feed.key}, '{REASON_COLUMN}', double(NULL), {REASON_COLUMN}
                FROM {table.name}"""
        )
    return warehouse.spark.sql(" UNION ALL ".join(queries))
