"""Recovery drill: inject a failure partway through a load to check that a restart completes it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.operators.validation import REASON_COLUMN
from tellerlake.plans.feeds import Feed
from tellerlake.sources.tables import AppendTable
from tellerlake.warehouse.layout import Warehouse
from tellerlake.warehouse.run import Run


class SimulatedOutage(OSError):
    """The failure injected by a recovery drill."""


class _FailingTable(AppendTable):
    def adopt(self, source_dir: str, schema: StructType, load_id: str) -> None:
        raise SimulatedOutage(
            f"Recovery drill: {load_id} stops before writing {self.path}"
        )


class _FailingQuarantineWarehouse(Warehouse):
    def quarantine(self, feed: Feed) -> AppendTable:
        return _FailingTable(self.spark, super().quarantine(feed).path)


def simulate_failure_and_restart(run: Run, feed: Feed, raw_df: DataFrame) -> None:
    """Fail the next load after writing clean rows but before rejects or keys, then rerun it."""
    warehouse = run.warehouse
    warehouse_args = (warehouse.spark, warehouse.env, warehouse.storage)
    try:
        replace(
            run, warehouse=_FailingQuarantineWarehouse(*warehouse_args)
        ).load_silver(feed, raw_df)
    except SimulatedOutage:
        replace(run, warehouse=Warehouse(*warehouse_args)).load_silver(feed, raw_df)
    else:
        raise ValueError("A drill needs a delivery that has not been loaded yet")


def get_record_destinations(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return a feed's clean and quarantined records, labeled with their destination table."""
    clean = warehouse.accepted(feed).stored().withColumn("destination", F.lit("clean"))
    quarantined = (
        warehouse.quarantine(feed).read().withColumn("destination", F.lit("quarantine"))
    )
    combined = clean.unionByName(quarantined, allowMissingColumns=True)
    return combined.select("row_id", feed.key, "destination", REASON_COLUMN)
