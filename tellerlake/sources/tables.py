"""Plain Parquet tables with idempotent writes, so an interrupted job can safely be rerun.

Each table stores its files under ``data`` and its metadata (schema and progress) under ``notes``.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.names import working
from tellerlake.operators.joins import null_safe_anti_join
from tellerlake.session import (
    batched_listing_settings,
    preferring,
    run_concurrently,
    small_split_settings,
)
from tellerlake.sources import catalog
from tellerlake.sources.files import MetadataStore, OwnFolder

LOAD_ID = "load_id"
# Flags existing rows that were rewritten to new files, so streaming readers can skip them.
RESTATED = working("restated")
# Catalog property holding the latest table version whose partitions have been registered.
REGISTERED_PROPERTY = "tellerlake.registered"

# By default, a file stream skips new files that are over a week older than the newest it has seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}
ALL_FILES_OPTIONS = NO_AGE_LIMIT_OPTIONS | {"recursiveFileLookup": "true"}
# Use zstd to save space: every record is stored in three layers, and again in each generation.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from a list, needs no Python workers."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns)


class Table:
    """A Parquet table. ``hidden`` columns are stored in the files but not exposed to readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        name: str = "",
        comment: str = "",
        hidden: Collection[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.comment = comment
        self.hidden = tuple(hidden)
        self.notes = MetadataStore(spark, f"{path}/notes")

    @property
    def data(self) -> str:
        return f"{self.path}/data"

    def exists(self) -> bool:
        return self.notes.get("schema") is not None

    def schema(self) -> StructType:
        schema_json = self.notes.get("schema")
        if schema_json is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return StructType.fromJson(schema_json)

    def stored(self) -> DataFrame:
        """Read all current rows, including hidden columns."""
        return self._scan(self.data)

    def read(self) -> DataFrame:
        return self.stored().drop(*self.hidden)

    def publish(self) -> None:
        """Register the table in the catalog so it can be queried by name."""
        self._register("OPTIONS (recursiveFileLookup true)")

    def _register(self, layout: str) -> dict[str, str]:
        visible_schema = self._shown()
        return catalog.register(
            self.spark, self.name, self.data, visible_schema, layout, self.comment
        )

    def _scan(self, *folders: str) -> DataFrame:
        schema = self.schema()
        with preferring(self.spark, batched_listing_settings(self.spark)):
            reader = self.spark.read.schema(schema).option("basePath", self.data)
            return reader.parquet(*folders).to(schema)

    def _shown(self) -> StructType:
        return StructType(
            [field for field in self.schema() if field.name not in self.hidden]
        )

    def _widen(self, schema: StructType) -> None:
        """Merge new columns into the stored schema. They read as null in existing files."""
        current_schema = self.schema() if self.exists() else StructType()
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in current_schema.names
        ]
        self.notes.set(schema=StructType([*current_schema, *new_fields]).jsonValue())


class SnapshotTable(Table):
    """A table that is fully overwritten on each write, such as a materialized query result."""

    @property
    def data(self) -> str:
        return f"{self.path}/data/{self.notes.get('side')}"

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Write to the inactive copy and then switch to it, so a failure leaves the active copy intact.

        ``metadata`` is committed in the same update as the switch.
        """
        inactive_side = "b" if self.notes.get("side") == "a" else "a"
        df.write.mode("overwrite").parquet(f"{self.path}/data/{inactive_side}")
        self.notes.set(
            side=inactive_side, schema=df.schema.toNullable().jsonValue(), **metadata
        )

    def clear(self) -> None:
        """Truncate both the active and inactive copies."""
        for _ in "ab":
            self.replace(empty_dataframe(self.spark, self.schema()))


class PartitionedTable(Table):
    """A table partitioned by one column, whose values must be dates, numbers or simple identifiers.

    A journal records the partitions affected by each write, so incremental consumers can skip
    unchanged partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str, **details):
        super().__init__(spark, path, **details)
        self.partition_by = partition_by
        self._journal = MetadataStore(spark, f"{path}/journal")

    def partitions(self) -> set[str]:
        prefix = f"{self.partition_by}="
        names = self.notes.files.below(self.data)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, at most one per partition folder."""
        values_df = df.select(F.col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def rewritten_partitions(self) -> list[str]:
        """Return all partitions that have ever been rewritten."""
        self.recover()
        return self.notes.get("rewritten", [])

    def version(self) -> int:
        return self._journal.version()

    def written_since(self, version: int) -> set[str]:
        return {
            partition
            for entry in self._journal.since(version)
            for partition in entry["partitions"]
        }

    def in_partitions(self, partitions: Collection[str]) -> Column:
        return F.col(self.partition_by).cast("string").isin(sorted(partitions))

    def only(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the files in any others."""
        existing = sorted(self.partitions().intersection(partitions))
        if not existing:
            return empty_dataframe(self.spark, self.schema())
        return self._scan(*map(self._folder, existing)).filter(
            self.in_partitions(existing)
        )

    def stream(self) -> DataFrame:
        """Return the table as a stream. Rows in rewritten partitions are emitted again.

        Do not read the stream while a write is incomplete.
        """
        self.recover()
        # A file deleted after listing was rewritten, so its rows are read from the replacement file.
        reader = self.spark.readStream.options(
            **NO_AGE_LIMIT_OPTIONS, ignoreMissingFiles=True
        )
        return reader.schema(self._shown()).parquet(self.data)

    def publish(self) -> None:
        if self.partition_by in self.hidden:
            super().publish()
            return
        registered_version = self._register(
            f"PARTITIONED BY ({self.partition_by})"
        ).get(REGISTERED_PROPERTY)
        if registered_version == str(self.version()):
            return
        if registered_version is None:
            catalog.find_partitions(self.spark, self.name)
        else:
            changed_partitions = self.partitions() & self.written_since(
                int(registered_version)
            )
            catalog.add_partitions(
                self.spark, self.name, self.partition_by, changed_partitions
            )
        catalog.set_property(
            self.spark, self.name, REGISTERED_PROPERTY, str(self.version())
        )

    def add(
        self,
        df: DataFrame,
        load: str,
        keys: Sequence[str],
        placed_like: DataFrame | None = None,
        balance: bool = True,
    ) -> None:
        """Idempotently append a load's rows to their partitions.

        Rows are deduplicated against stored keys only when retrying an incomplete attempt. If given,
        ``placed_like`` supplies the partition values, which avoids computing an expensive ``df``
        twice. Set ``balance=False`` if ``df`` is already rebalanced by the partition column.
        """
        self.recover()
        if self.notes.get("finished") == load:
            return
        is_retry = self.notes.get("started") == load
        new_df = (
            null_safe_anti_join(df, self.only(self.partitions_of(df)), keys)
            if is_retry
            else df
        )
        partitions_df = df if placed_like is None else placed_like
        append = partial(self._append, new_df, balance or is_retry, started=load)
        partitions, _ = run_concurrently(
            self.spark, [partial(self.partitions_of, partitions_df), append]
        )
        self._note_written(partitions)
        self.notes.set(finished=load, finished_at=self.version(), last_added=partitions)

    def last_added(self) -> list[str]:
        """Return the partitions of the last load completed by ``add``."""
        return self.notes.get("last_added", [])

    def fill(self, df: DataFrame) -> None:
        """Write a new table's initial load. The table exists only once the write completes."""
        self._write(
            self._arranged(df), "overwrite", {"partitionOverwriteMode": "static"}
        )
        self._note_written(self.partitions())
        self._widen(df.schema)

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, thinning: bool = False
    ) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from those same partitions.

        The data is staged first. If the job fails after staging, ``recover`` completes the rewrite.

        Use ``thinning`` when ``df`` is a filtered subset of those partitions. The rows are then
        written once, without staging or a shuffle. A failure leaves each partition either unchanged
        or fully rewritten, and the caller must reapply the filter.
        """
        if not partitions:
            return
        self.recover()
        rewritten = sorted({*self.notes.get("rewritten", ()), *partitions})
        if thinning:
            self._note_written(partitions)
            self.notes.set(
                rewritten=rewritten, rewrites=self.notes.get("rewrites", 0) + 1
            )
            self._overwrite(
                partitions, df.filter(self.in_partitions(partitions)), balance=False
            )
            return
        staging_folder = OwnFolder(self.spark, self.path, "staged")
        staging_path = f"{staging_folder.path}/data"
        df.filter(self.in_partitions(partitions)).write.parquet(staging_path)
        self._create(df.schema)
        self.notes.set(pending=[staging_path, sorted(partitions)], rewritten=rewritten)
        self.recover()
        staging_folder.remove()

    def recover(self) -> None:
        """Complete any staged rewrite. Call this before a read-modify-write operation."""
        if in_progress_partitions := self.notes.get("overwriting"):
            # Spark commits a partition by deleting the old folder and then renaming the new one.
            for partition in set(in_progress_partitions) - self.partitions():
                pattern = (
                    f"{self.data}/.spark-staging-*/{self.partition_by}={partition}"
                )
                if not (staged_folders := self.notes.files.matches(pattern)):
                    raise FileNotFoundError(
                        f"A failed write has lost {self._folder(partition)}"
                    )
                self.notes.files.move(staged_folders[-1], self._folder(partition))
            self.notes.set(overwriting=None)
        if pending := self.notes.get("pending"):
            staging_path, partitions = pending
            self._replace(
                partitions, self.spark.read.schema(self.schema()).parquet(staging_path)
            )
            self._note_written(partitions)
            self.notes.set(pending=None, rewrites=self.notes.get("rewrites", 0) + 1)

    def _overwrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        nonempty_partitions: Collection[str] = (),
        balance: bool = True,
    ) -> None:
        """Overwrite partitions in a single write. A failure leaves each unchanged or fully rewritten."""
        self._create(df.schema)
        self.notes.set(overwriting=sorted(partitions))
        self._replace(partitions, df, nonempty_partitions, balance)
        self.notes.set(overwriting=None)

    def _replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        nonempty_partitions: Collection[str] = (),
        balance: bool = True,
    ) -> None:
        """Replace partitions with ``df``, skipping the emptiness check for ``nonempty_partitions``."""
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        if empty_partitions := set(partitions).difference(nonempty_partitions):
            empty_partitions -= set(self.partitions_of(df))
        output_df = df.hint("rebalance", self.partition_by) if balance else df
        self._write(output_df, "overwrite", {"partitionOverwriteMode": "dynamic"})
        for partition in empty_partitions & self.partitions():
            empty_df = empty_dataframe(self.spark, df.drop(self.partition_by).schema)
            empty_df.write.mode("overwrite").parquet(self._folder(partition))

    def _append(self, df: DataFrame, balance: bool = True, **metadata: Any) -> None:
        self._create(df.schema)
        attempt = self.notes.get("attempt", 0) + 1
        self.notes.set(attempt=attempt, **metadata)
        # A unique attempt ID prevents this write from committing files left by a killed attempt.
        attempt_options = {"mapreduce.job.application.attempt.id": str(attempt)}
        self._write(self._arranged(df) if balance else df, "append", attempt_options)

    def _note_written(self, partitions: Collection[str]) -> None:
        self._journal.set(write=self.version() + 1, partitions=sorted(partitions))

    def _folder(self, partition: str) -> str:
        if not re.fullmatch(r"[\w+-]+", partition or ""):
            raise ValueError(
                f"Every {self.partition_by} must be a date, a number or a plain word"
            )
        return f"{self.data}/{self.partition_by}={partition}"

    def _create(self, schema: StructType) -> None:
        self.notes.files.make_folder(self.data)
        self._widen(schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by)

    def _write(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        # Limit AQE coalescing: even a few rows can span many files, which one task would open serially.
        coalesce_settings = {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
        }
        with preferring(df.sparkSession, coalesce_settings | COMPRESSION_SETTINGS):
            df.write.options(**options).parquet(self.data, mode, [self.partition_by])


class AppendTable(PartitionedTable):
    """A table that appends one partition per load and can be read as a stream."""

    def __init__(
        self, spark: SparkSession, path: str, *, hidden: Collection[str] = (), **details
    ):
        super().__init__(
            spark, path, LOAD_ID, hidden=(*hidden, LOAD_ID, RESTATED), **details
        )

    def append(self, df: DataFrame, load: str) -> None:
        """Write a load to its own partition. A retry overwrites the previous attempt."""
        self._create(df.schema)
        with preferring(df.sparkSession, small_split_settings() | COMPRESSION_SETTINGS):
            df.write.mode("overwrite").parquet(self._folder(load))

    def adopt(self, source_path: str, schema: StructType, load: str) -> None:
        """Move a folder of Parquet files, if it exists, into the table as a load. This is idempotent."""
        self._create(schema)
        if self.notes.files.exists(source_path):
            self.notes.files.move(source_path, self._folder(load))
        else:
            self.notes.files.make_folder(self._folder(load))

    def only_load(self, load: str) -> DataFrame:
        """Read one load directly from its partition folder, so Spark has an accurate size estimate."""
        return (
            self.spark.read.schema(self.schema())
            .parquet(self._folder(load))
            .drop(LOAD_ID)
        )

    def stream(self) -> DataFrame:
        """Stream the table, excluding restated rows. Do not read it while a load is incomplete."""
        reader = self.spark.readStream.schema(self._shown().add(RESTATED, "boolean"))
        stream_df = reader.options(**ALL_FILES_OPTIONS).parquet(self.data)
        return stream_df.filter(F.isnull(RESTATED)).drop(RESTATED)

    def _create(self, schema: StructType) -> None:
        fields = [field for field in schema if field.name != LOAD_ID]
        super()._create(StructType(fields).add(LOAD_ID, "string"))
