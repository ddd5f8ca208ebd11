"""Merge-on-read storage for results that late rows can change: a snapshot and a short changelog."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.joins import null_safe_anti_join
from tellerlake.sources.tables import SnapshotTable, empty_dataframe

CHANGE = "change"
LOGGED_LOADS = 8

Filter = Callable[[DataFrame], DataFrame]


def _net_changes(changelog: DataFrame) -> DataFrame:
    """Return the rows whose inserts and deletes do not cancel out."""
    grouped = changelog.groupBy(*changelog.drop(CHANGE).columns)
    return grouped.agg(F.sum(CHANGE).alias(CHANGE)).filter(F.col(CHANGE) != 0)


class ChangelogTable(SnapshotTable):
    """A table of distinct rows in which each load writes only its inserts and deletes.

    Late rows are scattered across all accounts and months, so rewriting the affected partitions
    would rewrite the whole table. Instead, the changelog is compacted into the snapshot every few
    loads and its directories are reused. The snapshot is sorted by ``order_by`` so that filters on
    that column benefit from data skipping.
    """

    def __init__(self, spark: SparkSession, path: str, order_by: str):
        super().__init__(spark, path)
        self._order_by = order_by

    def read(self) -> DataFrame:
        return self._after(self._logged(), lambda df: df)

    def before(self, load: str, row_filter: Filter) -> DataFrame | None:
        """Return the rows as they were before ``load``, or None if the table does not exist.

        Compacts the changelog first if it is full. ``row_filter`` is applied to the snapshot and
        the changelog before they are merged.
        """
        if not self.exists():
            return None
        if load not in self._logged() and len(self._logged()) >= LOGGED_LOADS:
            self.replace(self.read().orderBy(self._order_by), loads=[])
        return self._after(self._logged(but=load), row_filter)

    def revise(self, load: str, old_df: DataFrame | None, new_df: DataFrame) -> None:
        """Log the changes that replace ``old_df``, as returned by ``before``, with ``new_df``."""
        changes = new_df.withColumn(CHANGE, F.lit(1).cast("bigint"))
        if old_df is not None:
            changes = _net_changes(
                changes.unionByName(old_df.withColumn(CHANGE, F.lit(-1)))
            )
        prior_loads = self._logged(but=load)
        changes.write.mode("overwrite").parquet(self._slot(len(prior_loads)))
        self.notes.set(
            loads=[*prior_loads, load], schema=new_df.schema.toNullable().jsonValue()
        )

    def _logged(self, but: str | None = None) -> list[str]:
        return [load for load in self.notes.get("loads", ()) if load != but]

    def _slot(self, index: int) -> str:
        return f"{self.path}/log/{index}"

    def _after(self, loads: Sequence[str], row_filter: Filter) -> DataFrame:
        has_snapshot = self.notes.get("side") is not None
        snapshot = (
            row_filter(self.stored())
            if has_snapshot
            else empty_dataframe(self.spark, self.schema())
        )
        if not loads:
            return snapshot
        reader = self.spark.read.schema(self.schema().add(CHANGE, "long"))
        changes = _net_changes(
            row_filter(reader.parquet(*map(self._slot, range(len(loads)))))
        )
        inserts, deletes = (
            changes.filter(f"{CHANGE} {op} 0").drop(CHANGE) for op in "><"
        )
        return (
            null_safe_anti_join(snapshot, deletes, inserts.columns).union(inserts)
            if has_snapshot
            else inserts
        )
