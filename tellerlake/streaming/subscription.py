"""Stream from a published table, deduplicating rows redelivered by partition rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tellerlake.operators.joins import null_safe_anti_join
from tellerlake.sources.tables import PartitionedTable
from tellerlake.streaming.runner import drain


class Subscription(PartitionedTable):
    """A consumer's copy of ``source`` that keeps the first record received for each key.

    The table is append-only, so downstream streams never read a row twice.
    """

    def __init__(self, source: PartitionedTable, path: str, keys: Sequence[str]):
        super().__init__(source.spark, path, source.partition_by)
        self._source = source
        self._keys = keys

    def catch_up(self, *columns: str | Column) -> None:
        """Ingest ``columns`` and the partition column from rows written since the last call."""

        def append_batch(batch_df: DataFrame, load_id: str) -> None:
            new_df = batch_df.select(*columns, self.partition_by)
            # Only rewritten partitions can redeliver a row, so deduplicate against those alone.
            if self.exists() and (rewritten := self._source.rewritten_partitions()):
                affected_partitions = set(rewritten).intersection(
                    self.partitions_of(new_df)
                )
                new_df = null_safe_anti_join(
                    new_df, self.only(affected_partitions), self._keys
                )
            self.add(new_df, load_id, self._keys)

        drain(self._source.stream(), f"{self.path}/progress", append_batch)
        if not self.exists():
            append_batch(self._source.read().limit(0), "empty")
