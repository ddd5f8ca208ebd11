"""Table definitions, catalog names and storage paths for a warehouse environment."""

from __future__ import annotations

import re
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tellerlake.names import working
from tellerlake.plans.feeds import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    TRANSACTIONS,
    Feed,
)
from tellerlake.session import run_concurrently
from tellerlake.sources import catalog
from tellerlake.sources.extract import PROVENANCE_COLUMNS
from tellerlake.sources.files import FileSystem, MetadataStore
from tellerlake.sources.scratch import scratch_folder
from tellerlake.sources.tables import (
    LOAD_ID,
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    Table,
)
from tellerlake.streaming.dedup import SeenKeys
from tellerlake.streaming.subscription import Subscription
from tellerlake.streaming.upsert import KeyedTable

LAYERS = ("bronze", "silver", "gold")

# Flags fact rows that a reload read from quarantine before they were released.
UNRELEASED = working("unreleased")

DIMENSIONS = {
    CUSTOMERS: (
        "gold_dim_customer",
        "Customers with full names and masked contact details",
    ),
    BRANCHES: (
        "gold_dim_branch",
        "Branches with their location and age when first loaded",
    ),
    ACCOUNTS: (
        "gold_dim_account",
        "Accounts with product, status and age when first loaded",
    ),
}

KPIS = {
    "kpi_total_transaction_value": "Total, mean, largest and smallest successful amount",
    "kpi_total_transaction_count": "Number of successful transactions",
    "kpi_account_outflow_inflow": "Money in, money out and transfers per account",
    "kpi_transaction_by_month": "Transaction count and value per month of the year",
}


class Warehouse:
    """An environment's tables, stored under ``<storage>/<env>`` in ``<env>_<layer>`` namespaces.

    Silver and gold tables, their checkpoints and their deduplication state are versioned by
    *generation*. A full refresh builds a new generation alongside the current one, then switches
    to it. ``key_buckets`` is the initial bucket count for new seen-key tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        env: str,
        storage: str,
        key_buckets: int | None = None,
        generation: str | None = None,
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", env):
            raise ValueError(
                f"Use lower-case letters, digits and _ for an environment: {env!r}"
            )
        self.spark = spark
        self.env = env
        self.storage = storage
        self.key_buckets = key_buckets
        self.root = FileSystem(spark, storage).absolute(f"{storage}/{env}")
        self._notes = MetadataStore(spark, f"{self.root}/notes")
        self._generation = generation
        for layer in LAYERS:
            catalog.create_namespace(
                spark, self.namespace(layer), f"{self.root}/{layer}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty environment whose files exist for the lifetime of the application."""
        return cls(
            spark, f"trial_{uuid4().hex[:12]}", scratch_folder(spark, "warehouse")
        )

    @property
    def generation(self) -> str:
        return self._generation or self._notes.get("generation", "first")

    def next_generation(self) -> Warehouse:
        """Return an unpublished generation with the same bronze and empty silver and gold tables."""
        return Warehouse(
            self.spark, self.env, self.storage, self.key_buckets, uuid4().hex
        )

    def note_run(self, run_time: datetime) -> None:
        """Record a completed run and make its generation the current one."""
        self._notes.set(generation=self.generation, last_run=run_time.isoformat())

    def last_run(self) -> datetime:
        return datetime.fromisoformat(self._notes.get("last_run"))

    def namespace(self, layer: str) -> str:
        return f"{self.env}_{layer}"

    def bronze(self, feed: Feed) -> AppendTable:
        comment = f"Raw {feed.name} as delivered, with file lineage"
        return AppendTable(
            **self._place("bronze", f"bronze_{feed.name}"), comment=comment
        )

    def malformed(self, feed: Feed) -> AppendTable:
        comment = (
            f"Landed {feed.name} with more or fewer fields than their file's header"
        )
        table_kwargs = self._place("bronze", f"bronze_{feed.name}_malformed")
        return AppendTable(**table_kwargs, comment=comment)

    def clean(self, feed: Feed) -> Table:
        if feed is not CUSTOMERS:
            return self.accepted(feed)
        return KeyedTable(
            **self._place("silver", f"silver_{feed.name}"),
            keys=[feed.key],
            sequence=ARRIVAL_ORDER,
            omit=(*PROVENANCE_COLUMNS, *feed.unpublished),
            comment=f"Validated {feed.name}, one current row per id",
        )

    def clean_keys(self, feed: Feed) -> DataFrame:
        return self.clean(feed).stored().select(feed.key)

    def accepted(self, feed: Feed) -> AppendTable:
        """Return the table of valid records per load: the silver table or its upsert change log."""
        name = (
            f"silver_{feed.name}_changes"
            if feed is CUSTOMERS
            else f"silver_{feed.name}"
        )
        return AppendTable(
            **self._place("silver", name),
            hidden=(*PROVENANCE_COLUMNS, *feed.unpublished),
            comment=f"Validated {feed.name}",
        )

    def quarantine(self, feed: Feed) -> AppendTable:
        return AppendTable(
            **self._place("silver", f"silver_{feed.name}_quarantine"),
            comment=f"Rejected {feed.name} with every rule's flag and the first reason",
        )

    def undecided(self, feed: Feed) -> AppendTable:
        return AppendTable(
            **self._place("silver", f"silver_{feed.name}_undecided"),
            comment=f"Those {feed.name} that broke no rule but lack a value that one needs",
        )

    def seen_keys(self, feed: Feed) -> SeenKeys:
        return SeenKeys(
            **self._place("silver", f"seen_{feed.name}"), buckets=self.key_buckets
        )

    def dimension(self, feed: Feed) -> AppendTable:
        name, comment = DIMENSIONS[feed]
        return AppendTable(**self._place("gold", name), comment=comment)

    @property
    def fact(self) -> PartitionedTable:
        return PartitionedTable(
            **self._place("gold", "gold_fact_transactions"),
            partition_by="transaction_date",
            hidden=[LOAD_ID, UNRELEASED],
            comment="Clean transactions with dimension keys, calendar parts and status flags",
        )

    def kpi(self, name: str) -> SnapshotTable:
        return SnapshotTable(**self._place("gold", name), comment=KPIS[name])

    @property
    def kpi_summary(self) -> SnapshotTable:
        return SnapshotTable(**self._place("gold", "monthly_summary"))

    @property
    def erasure_list(self) -> SnapshotTable:
        return SnapshotTable(**self._place("silver", "erasure_list"))

    def fact_subscription(self, consumer: str) -> Subscription:
        """Return a consumer's fact table subscription, which stores the transactions it received."""
        path = self._place("gold", f"subscription_{consumer}")["path"]
        return Subscription(self.fact, path, [TRANSACTIONS.key])

    def monitor_folder(self, name: str) -> str:
        return self._place("gold", f"monitor_{name}")["path"]

    def main_tables(self) -> list[Table]:
        """Return the sixteen consumer-facing silver and gold tables."""
        return [
            *map(self.clean, FEEDS),
            *map(self.quarantine, FEEDS),
            *map(self.dimension, DIMENSIONS),
            self.fact,
            *map(self.kpi, KPIS),
        ]

    def publish(self) -> None:
        """Register every existing table in the catalog. This is idempotent."""
        table_getters = (self.bronze, self.malformed, self.undecided)
        tables = [
            *self.main_tables(),
            *(get_table(feed) for get_table in table_getters for feed in FEEDS),
        ]
        run_concurrently(
            self.spark, [table.publish for table in tables if table.exists()]
        )

    def _place(self, layer: str, table_name: str) -> dict:
        layer_dir = layer if layer == "bronze" else f"{layer}/{self.generation}"
        path = f"{self.root}/{layer_dir}/{table_name}"
        qualified_name = f"{self.namespace(layer)}.{table_name}"
        return {"spark": self.spark, "path": path, "name": qualified_name}
