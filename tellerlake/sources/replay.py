"""Replay an extract's history in arrival order, for backfills and test runs."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import batched
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tellerlake.names import working
from tellerlake.session import preferring, small_split_settings
from tellerlake.sources.files import FileSystem
from tellerlake.sources.scratch import scratch_folder
from tellerlake.sources.tables import ALL_FILES_OPTIONS, empty_dataframe

MOVE_THREADS = 16
MOVE_BATCH_SIZE = 10_000

_DELIVERY = working("delivery")
# Each archive row holds an entire file, and by default Spark reads thousands of rows per batch.
_SMALL_READ_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
# Convert form encoding to URL path encoding, then escape characters that Spark treats specially.
_ESCAPE_REPLACEMENTS = {
    r"\+": "%20",
    r"\*": "%2A",
    "%7E": "~",
    r"^\.|\.(?!csv$)": "%2E",
    "^_|_$": "%5F",
}


def _delivery_number(arrival_time: Column, cutoffs: Sequence[datetime]) -> Column:
    """Return the zero-based delivery number. Arrivals exactly at a cutoff go in the earlier delivery."""
    return sum(((arrival_time > cutoff).cast("int") for cutoff in cutoffs), F.lit(0))


class DeliveryReplay:
    """Split rows by ``ingestion_date`` at ``cutoffs`` and stream them one delivery at a time."""

    def __init__(self, df: DataFrame, cutoffs: Sequence[datetime]):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = scratch_folder(self._spark, "deliveries")
        self._numbers = iter(range(len(cutoffs) + 1))
        deliveries_df = df.withColumn(
            _DELIVERY, _delivery_number(F.col("ingestion_date"), cutoffs)
        )
        # One concurrent writer per delivery avoids buffering and sorting rows in each task.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(cutoffs) + 2)
        }
        with preferring(self._spark, writer_settings | small_split_settings()):
            deliveries_df.write.partitionBy(_DELIVERY).parquet(f"{self._folder}/held")

    def __iter__(self) -> Iterator[DataFrame]:
        return self

    def __next__(self) -> DataFrame:
        """Release the next delivery and return a stream of all deliveries released so far."""
        delivery = next(self._numbers)
        fs = FileSystem(self._spark, self._folder)
        inbox = f"{self._folder}/inbox"
        staging_path = f"{self._folder}/held/{_DELIVERY}={delivery}"
        if fs.exists(staging_path):
            fs.move(staging_path, f"{inbox}/{delivery}")
        else:
            empty_dataframe(self._spark, self._schema).write.parquet(
                f"{inbox}/{delivery}"
            )
        return (
            self._spark.readStream.schema(self._schema)
            .options(**ALL_FILES_OPTIONS)
            .parquet(inbox)
        )


class LandingReplay:
    """Restore archived CSV files to ``folder`` in deliveries split by ``landed_at``.

    Each file is written to ``<feed>/<landing time>/<percent-encoded name>`` with its original
    modification time. On a mounted file system, the executors do all of this. On other storage,
    the executors write the contents and the driver sets file names and modification times.
    """

    def __init__(self, archive_df: DataFrame, cutoffs: Sequence[datetime]):
        scratch_path = scratch_folder(archive_df.sparkSession, "landings")
        self.folder = f"{scratch_path}/landing"
        self._held = f"{scratch_path}/held"
        self._files = FileSystem(archive_df.sparkSession, scratch_path)
        self._archive = archive_df.select(
            _delivery_number(F.col("landed_at"), cutoffs).alias(_DELIVERY),
            F.concat_ws(
                "/",
                _escape_file_name("feed"),
                _format_landing_time(),
                _escape_file_name("file_name"),
            ).alias("place"),
            F.unix_millis("modified_at").alias("modified"),
            # Strip the trailing newline, since one is appended when the file is written.
            F.regexp_replace("content", "\n\\z", "").alias("text"),
        )

    def land(self, delivery: int) -> None:
        files_df = self._archive.filter(F.col(_DELIVERY) == delivery)
        with preferring(
            files_df.sparkSession, small_split_settings() | _SMALL_READ_BATCH_SETTINGS
        ):
            if mount_path := self._files.mounted(self.folder):
                _write_in_place(files_df, mount_path)
            else:
                self._write_and_move(files_df, f"{self._held}/{delivery}")

    def _write_and_move(self, files_df: DataFrame, staging_path: str) -> None:
        def move_file(path_hash: str, relative_path: str, modified_ms: int) -> None:
            (part_file,) = self._files.matches(
                f"{staging_path}/slot={path_hash}/part-*"
            )
            self._files.set_modified(part_file, modified_ms)
            self._files.move(part_file, f"{self.folder}/{relative_path}")

        files_df = files_df.withColumn("slot", F.sha2("place", 256))
        contents_df = files_df.select("slot", "text")
        paths_df = files_df.select("slot", "place", "modified")
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        if contents_df.rdd.getNumPartitions() < parallelism:
            contents_df = contents_df.repartition(parallelism, "slot")
        contents_df.write.partitionBy("slot").text(staging_path, compression="none")
        with ThreadPoolExecutor(MOVE_THREADS) as pool:
            for batch in batched(paths_df.toLocalIterator(), MOVE_BATCH_SIZE):
                list(pool.map(move_file, *zip(*batch)))


def _write_in_place(files_df: DataFrame, folder: str) -> None:
    def write_file(row: Row) -> None:
        path = Path(folder, row.place)
        path.parent.mkdir(parents=True, exist_ok=True)
        # Spark skips hidden files, so a failed or retried task never exposes a partial file.
        temp_path = path.with_name(f".{uuid4().hex}.draft")
        temp_path.write_bytes(row.text + b"\n")
        os.utime(temp_path, ns=(row.modified * 1_000_000,) * 2)
        temp_path.replace(path)

    files_df.select("place", "modified", F.col("text").cast("binary")).foreach(
        write_file
    )


def _format_landing_time() -> Column:
    """Format the landing time as a sortable UTC string, regardless of the session time zone."""
    since_epoch = "unix_micros(landed_at) * INTERVAL '0.000001' SECOND"
    utc = F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}")
    return F.to_csv(F.struct(utc), {"timestampNTZFormat": "yyyyMMdd'T'HHmmssSSSSSS"})


def _escape_file_name(column: str) -> Column:
    """Percent-encode a file name so it is portable and Spark won't treat it as hidden or compressed."""
    name = F.url_encode(column)
    for pattern, replacement in _ESCAPE_REPLACEMENTS.items():
        name = F.regexp_replace(name, pattern, replacement)
    return name
