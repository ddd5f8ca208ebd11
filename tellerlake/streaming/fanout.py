"""Route the rows of a single load to multiple tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.names import working
from tellerlake.session import preferring
from tellerlake.sources.files import MetadataStore
from tellerlake.sources.tables import COMPRESSION_SETTINGS, AppendTable

_ROUTE = working("route")


class Route(NamedTuple):
    """A rule routing rows that match ``condition`` to ``table``, whose schema excludes ``omit``."""

    condition: Column
    table: AppendTable
    omit: Collection[str] = ()


def fan_out(rows: DataFrame, routes: Sequence[Route], load: str, folder: str) -> None:
    """Append each row to the table of its first matching route.

    The rows are computed once and staged under ``folder``, partitioned by route. Each partition is
    then moved into its target table. If the job fails between moves, the retry moves the remaining
    partitions from the same staged write, so no row is duplicated across tables or lost.
    """
    metadata = MetadataStore(rows.sparkSession, f"{folder}/notes")
    staging_path = f"{folder}/{load}"
    if metadata.get("written") != load:
        route_index = F.coalesce(
            *[F.when(route.condition, i) for i, route in enumerate(routes)]
        )
        writer = rows.withColumn(_ROUTE, route_index).write.option(
            "partitionOverwriteMode", "static"
        )
        # One concurrent writer per route avoids buffering and sorting rows in each task.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(routes) + 1)
        }
        with preferring(rows.sparkSession, writer_settings | COMPRESSION_SETTINGS):
            writer.parquet(staging_path, "overwrite", [_ROUTE])
        metadata.set(written=load)
    for i, route in enumerate(routes):
        schema = StructType(
            [field for field in rows.schema if field.name not in route.omit]
        )
        route.table.adopt(f"{staging_path}/{_ROUTE}={i}", schema, load)
