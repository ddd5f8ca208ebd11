"""Expose a warehouse's persisted tables to reports to avoid recomputing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.bank import Bank
from tellerlake.plans.feeds import ACCOUNTS, BRANCHES, Feed
from tellerlake.sources.files import MetadataStore
from tellerlake.sources.landing import LANDING_ORDER
from tellerlake.sources.tables import LOAD_ID
from tellerlake.warehouse import contents
from tellerlake.warehouse.layout import Warehouse


class StoredBank(Bank):
    """Banking model backed by a warehouse's tables as of its latest run."""

    def __init__(self, warehouse: Warehouse):
        last_run_time = warehouse.last_run()
        super().__init__(
            lambda feed: warehouse.bronze(feed).read(), last_run_time, LANDING_ORDER
        )
        self.warehouse = warehouse

    def stage(self, feed: Feed) -> DataFrame:
        return contents.stage(self.warehouse, feed)

    def accepted(self, feed: Feed) -> DataFrame:
        return self.warehouse.accepted(feed).stored().drop(LOAD_ID)

    def keys(self, feed: Feed, extra_columns: Sequence[str] = ()) -> DataFrame:
        return self.warehouse.clean(feed).read().select(feed.key, *extra_columns)

    def quarantine(self, feed: Feed) -> DataFrame:
        return self.warehouse.quarantine(feed).read()

    def dim_branch(self) -> DataFrame:
        return self.warehouse.dimension(BRANCHES).read()

    def dim_account(self) -> DataFrame:
        return self.warehouse.dimension(ACCOUNTS).read()

    def fact(self, keep: Sequence[str] = ()) -> DataFrame:
        if keep:
            raise ValueError(f"The stored fact does not have {', '.join(keep)}")
        return self.warehouse.fact.read()


def open_bank(spark: SparkSession, data_dir: str) -> Bank:
    """Load the banking model from an extract or a warehouse's ``<storage>/<env>`` directory."""
    if not MetadataStore(spark, f"{data_dir}/notes").get("last_run"):
        return Bank.from_extract(spark, data_dir)
    storage, _, env = f"{data_dir}".rstrip("/").rpartition("/")
    return StoredBank(Warehouse(spark, env, storage or "."))
