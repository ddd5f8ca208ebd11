"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_LOCK = Lock()
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run issues many short queries, so reuse generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Compressed rows expand roughly 20x in memory when sorted or hashed.
TASK_BYTES = 16 << 20
FILES_PER_TASK = 64
SHUFFLE_EXPANSION_FACTOR = 4
# Spark's size estimate exceeds this threshold when an input has no statistics.
_UNKNOWN_BYTES = 1 << 60


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("tellerlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate shuffle partitions from the input size, with the session's count as the minimum."""
    input_bytes = stored_bytes if stored_bytes < _UNKNOWN_BYTES else 0
    return max(
        shuffle_partitions(spark), input_bytes * SHUFFLE_EXPANSION_FACTOR // TASK_BYTES
    )


def small_split_settings() -> dict[str, str]:
    """Return settings that cap the input split size but still pack many small files per task."""
    return {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.files.openCostInBytes": str(TASK_BYTES // FILES_PER_TASK),
    }


def small_task_settings(spark: SparkSession, stored_bytes: int) -> dict[str, str]:
    """Return settings that scale the task count, rather than the task size, with the input."""
    num_partitions = estimate_shuffle_partitions(spark, stored_bytes)
    return small_split_settings() | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }


def batched_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting that caps file listing parallelism to avoid one task per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the tuning settings that are not explicitly set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and is unset when the
    last context using it exits.
    """
    with _LOCK:
        managed_keys = [
            key
            for key in settings
            if _REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _LOCK:
            for key in managed_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits calls to a thread pool. A call may wait on earlier ones.

    On exit, wait for all calls to finish, then raise the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, calls: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent calls concurrently so small jobs use task slots a large job leaves idle.

    All calls finish before this function returns or raises.
    """
    with in_background(spark) as submit:
        futures = [submit(call) for call in calls]
    return [future.result() for future in futures]
