"""Tables with one current row per key, maintained by upserts (SCD type 1)."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.names import working
from tellerlake.operators.dedup import last_per_key
from tellerlake.operators.joins import null_safe_anti_join
from tellerlake.sources.scratch import staged
from tellerlake.sources.tables import PartitionedTable
from tellerlake.streaming.runner import drain

PIECE, _HASH, _KEY, _OLDEST, _HOMES = map(
    working, ("piece", "key_hash", "key", "oldest", "homes")
)


class KeyedTable(PartitionedTable):
    """A table that keeps the row with the highest ``sequence`` for each key.

    ``sequence`` should be unique within a key. Upserts replace whole rows and never delete keys, so
    they are idempotent and order-independent. ``omit`` lists columns to exclude; any that are part
    of the sequence are stored as hidden columns to detect stale changes. To recover from an
    interrupted write, reapply the same changes.

    New keys are appended, and only partitions with superseded rows are rewritten. By default, a
    partition holds the new keys written by one task in one load, so its size stays bounded as the
    table grows. A ``partition_by`` column must never be null. If it is derived from the key, set
    ``keys_move=False`` to avoid scanning other partitions for existing keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence: Sequence[str],
        *,
        omit: Collection[str] = (),
        partition_by: str = PIECE,
        keys_move: bool = True,
        **kwargs,
    ):
        super().__init__(spark, path, partition_by, hidden=(*omit, PIECE), **kwargs)
        self.keys = keys
        self.sequence = sequence
        self._keys_move = keys_move
        self._dropped = [name for name in omit if name not in (*sequence, partition_by)]

    def follow(self, changes: DataFrame) -> None:
        """Upsert the changes that have arrived on the stream since the last call."""
        drain(
            changes, f"{self.path}/progress", lambda batch_df, _: self.upsert(batch_df)
        )

    def upsert(self, changes: DataFrame) -> None:
        changes = changes.drop(*self._dropped)
        if not self.exists():
            self.fill(self._placed(last_per_key(changes, self.keys, self.sequence)))
            return
        self.recover()
        with staged(self.spark, self._winners(changes)) as upserts:
            moves = upserts.select(F.explode_outer(_HOMES), self.partition_by).toDF(
                "old", "new"
            )
            partition_sets = moves.selectExpr(
                "collect_set(old)", "collect_set(string(new))"
            )
            stale_partitions, target_partitions = partition_sets.first()
            rows = upserts.drop(_HOMES)
            in_stale_partition = self.in_partitions(stale_partitions)
            self._note_written(target_partitions)
            if stale_partitions:
                updates = upserts.filter(F.isnotnull(_HOMES))
                unchanged = null_safe_anti_join(
                    self.only(stale_partitions), updates, self.keys
                )
                self._overwrite(
                    stale_partitions,
                    unchanged.unionByName(rows.filter(in_stale_partition), True),
                    target_partitions,
                )
            if set(target_partitions).difference(stale_partitions):
                self._append(rows.filter(~in_stale_partition))

    def _winners(self, changes: DataFrame) -> DataFrame:
        """Return the inserts and updates to apply, with the partitions that contain each key.

        A key can exist in two partitions only after an interrupted write.
        """
        stored = (
            self.stored() if self._keys_move else self.only(self.partitions_of(changes))
        )
        cast_keys = [
            F.col(name).try_cast(stored.schema[name].dataType) for name in self.keys
        ]
        # Lead with a hash: Spark sorts numeric prefixes fast but compares structs field by field.
        join_keys = {_HASH: F.hash(*cast_keys), _KEY: F.struct(*self.keys)}
        changes = changes.withColumns(join_keys)
        sequence = F.struct(*self.sequence)
        existing_keys = (
            stored.withColumns(join_keys)
            .join(changes.select(*join_keys).distinct(), list(join_keys), "left_semi")
            .groupBy(*join_keys)
            .agg(
                F.min(sequence), F.collect_set(F.col(self.partition_by).cast("string"))
            )
            .toDF(*join_keys, _OLDEST, _HOMES)
        )
        joined = last_per_key(changes, list(join_keys), self.sequence).join(
            existing_keys, list(join_keys), "left"
        )
        upserts = joined.filter(F.isnull(_OLDEST) | (sequence > F.col(_OLDEST)))
        return self._placed(upserts.drop(*join_keys, _OLDEST), F.array_min(_HOMES))

    def _placed(self, df: DataFrame, *existing_partition: Column) -> DataFrame:
        if self.partition_by != PIECE:
            return df
        new_partition = F.concat(
            F.lit(f"load-{self.version()}-"), F.spark_partition_id()
        )
        return df.withColumn(PIECE, F.coalesce(*existing_partition, new_partition))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Skip repartitioning for the default layout, where rows are already colocated."""
        return df if self.partition_by == PIECE else super()._arranged(df)
