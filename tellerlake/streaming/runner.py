"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tellerlake.operators.joins import estimate_input_bytes
from tellerlake.session import (
    batched_listing_settings,
    preferring,
    small_split_settings,
    small_task_settings,
)

# The streaming state never expires, so use RocksDB to keep it off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drain(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each new micro-batch since the last checkpoint, then stop.

    Load IDs sort in processing order. A failed batch is retried on the next run with the same rows
    and load ID, so ``batch_handler`` must be idempotent. Its exceptions are re-raised unwrapped.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with preferring(
                batch_df.sparkSession,
                small_task_settings(
                    batch_df.sparkSession, estimate_input_bytes(batch_df)
                ),
            ):
                batch_handler(batch_df, f"load-{batch_id:09d}")
        except Exception as error:
            errors.append(error)
            raise

    spark = stream.sparkSession
    # The first run fixes the number of state partitions, and Spark's default suits few clusters.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    writer = stream.writeStream.outputMode(output_mode).trigger(availableNow=True)
    state_settings = (
        {} if output_mode == "append" else ROCKSDB_STATE_SETTINGS | shuffle_settings
    )
    # The query clones the session at startup, but file listing and splitting use the original.
    with preferring(spark, batched_listing_settings(spark) | small_split_settings()):
        with preferring(spark, state_settings):
            query = writer.foreachBatch(process_batch).start(
                checkpointLocation=checkpoint
            )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()
