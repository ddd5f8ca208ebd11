"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tellerlake.operators.joins import estimate_input_bytes
from tellerlake.session import preferring, small_task_settings
from tellerlake.sources.files import OwnFolder

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(-cluster)?(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_app_scoped_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    folder = OwnFolder(spark, shared_folder(spark), f"tellerlake-{purpose}")
    folder.remove_on_exit()
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    return _create_app_scoped_folder(spark, purpose).path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, in the same session by default.

    This truncates the lineage and gives downstream steps accurate size statistics and column
    pruning. The files are deleted by ``discard_materialized`` or when the application exits.
    """
    reader = reader or rows.sparkSession
    folder = _create_app_scoped_folder(reader, "rows")
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(f"{folder.path}/data")
    materialized_df = reader.read.schema(rows.schema).parquet(f"{folder.path}/data")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def tasks_sized_for(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales task count, rather than task size, with the input size."""
    return preferring(
        rows.sparkSession,
        small_task_settings(rows.sparkSession, estimate_input_bytes(rows)),
    )


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize using small tasks, for plans whose tasks buffer their entire input in memory."""
    with tasks_sized_for(rows):
        return materialize(rows)


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def materialize_and_discard(
    upstream_dfs: Iterable[DataFrame], rows: DataFrame
) -> DataFrame:
    """Materialize ``rows``, then discard the materialized inputs that are no longer needed."""
    materialized_df = materialize(rows)
    discard_materialized(*upstream_dfs)
    return materialized_df


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block."""
    materialized_df = materialize(rows, spark)
    try:
        yield materialized_df
    finally:
        discard_materialized(materialized_df)
