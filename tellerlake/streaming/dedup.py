"""Deduplicate a stream against the full history of previously seen keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.names import working
from tellerlake.operators.dedup import first_per_key
from tellerlake.operators.joins import estimate_input_bytes
from tellerlake.sources import catalog
from tellerlake.sources.files import MetadataStore
from tellerlake.sources.tables import LOAD_ID

# Each bucket is written by a single task, which holds the bucket's keys in memory.
KEYS_PER_BUCKET = 1_000_000
# Maximum input file bytes per bucket for the hash join. A larger load shuffles about as much data
# as the full history would.
MOST_HASHED_BYTES = 4 << 20

SEEN_KEY = working("seen_key")
_SCHEMA = StructType().add(SEEN_KEY, "string").add(LOAD_ID, "string")


def encode_seen_key(key: str) -> Column:
    """Encode a key as a non-null string, since a null-safe join cannot use bucketing."""
    return F.coalesce(F.concat(F.col(key), F.lit("=")), F.lit(""))


class SeenKeys:
    """Deduplication state: keys from previous loads, stored in a bucketed catalog table.

    A streaming ``dropDuplicates`` would keep an arbitrary record per key within a load. Storing the
    keys in a table lets the caller choose the record, and a daily load scans the history without
    shuffling it. The bucket count starts at ``buckets`` and doubles as the number of keys grows.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, buckets: int | None = None
    ):
        self.spark = spark
        self.name = name
        self._path = path
        self._notes = MetadataStore(spark, f"{path}/notes")
        self._use(self._notes.get("buckets", buckets or 1))
        if self.any():
            catalog.find_partitions(spark, name)

    def any(self) -> bool:
        return self._notes.version() > 0

    def first_unseen(
        self, df: DataFrame, key: str, order_by: Sequence[str], load: str
    ) -> DataFrame:
        """Return the first row by ``order_by`` for each key not seen in any other load.

        Nulls count as one key. Deduplication and the anti join use the same column, so the rows are
        shuffled only once.
        """
        keyed_df = df.withColumn(SEEN_KEY, encode_seen_key(key))
        deduped_df = first_per_key(keyed_df, [SEEN_KEY], order_by)
        if not self.any():
            return deduped_df.drop(SEEN_KEY)
        # Force a sort-merge join: keys compress so well that Spark would broadcast many millions of
        # them based on file size.
        history_df = self._earlier(keyed_df.select(SEEN_KEY), load).hint("merge")
        return deduped_df.join(history_df, SEEN_KEY, "left_anti").drop(SEEN_KEY)

    def contested(self, df: DataFrame, key: str, load: str) -> DataFrame:
        """Return the encoded duplicate keys for which ``first_unseen`` would drop a row."""
        keys = df.select(encode_seen_key(key).alias(SEEN_KEY))
        if self.any():
            keys = keys.union(self._earlier(keys, load))
        return keys.groupBy(SEEN_KEY).count().filter("count > 1").select(SEEN_KEY)

    def record(self, df: DataFrame, key: str, load: str) -> None:
        """Store a load's keys, overwriting any from a previous attempt at the same load."""
        previous_count = self._notes.get(
            "earlier" if self._notes.get("load") == load else "total", 0
        )
        total_count = previous_count + df.count()
        if doublings := (
            max(total_count - 1, 0) // (self.buckets * KEYS_PER_BUCKET)
        ).bit_length():
            history_df = self.spark.read.schema(_SCHEMA).parquet(self._folder())
            self._use(self.buckets << doublings)
            self._insert(
                history_df.filter(F.col(LOAD_ID) != load).select(SEEN_KEY), "earlier"
            )
        self._notes.set(
            buckets=self.buckets, load=load, earlier=previous_count, total=total_count
        )
        self._insert(df.select(encode_seen_key(key).alias(SEEN_KEY)), load)

    def _earlier(self, incoming_df: DataFrame, load: str) -> DataFrame:
        """Return keys from other loads, including at least those that also appear in ``incoming_df``."""
        history_df = (
            self.spark.table(self.name).filter(F.col(LOAD_ID) != load).select(SEEN_KEY)
        )
        # The bucket count is sized for the history and may be far too low for a large load.
        if estimate_input_bytes(incoming_df) > self.buckets * MOST_HASHED_BYTES:
            return history_df
        # A shuffle hash join with the daily load as the build side avoids sorting the history.
        build_df = (
            incoming_df.distinct()
            .repartition(self.buckets, SEEN_KEY)
            .hint("shuffle_hash")
        )
        return history_df.join(build_df, SEEN_KEY, "left_semi")

    def _folder(self) -> str:
        return f"{self._path}/data-{self.buckets}"

    def _use(self, buckets: int) -> None:
        self.buckets = buckets
        self._notes.files.make_folder(self._folder())
        layout = f"PARTITIONED BY ({LOAD_ID}) CLUSTERED BY ({SEEN_KEY}) INTO {buckets} BUCKETS"
        comment = "Keys that have been loaded, valid or not"
        catalog.register(
            self.spark, self.name, self._folder(), _SCHEMA, layout, comment
        )

    def _insert(self, keys: DataFrame, load: str) -> None:
        keys.sparkSession.catalog.refreshTable(self.name)
        keys.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({LOAD_ID} = '{load}') SELECT * FROM {{keys}}",
            keys=keys.repartition(self.buckets, SEEN_KEY),
        )
        self.spark.catalog.refreshTable(self.name)
