"""Skew-resistant running sums and previous/next row lookups within a key.

A plain window sorts all of a key's rows in one task. Here a hot key is range-partitioned into
roughly equal slices at sampled boundaries. Each slice is windowed independently, then combined with
the aggregates of the key's other slices. Boundaries come from the data rather than the calendar, so
a key is split evenly even if all its rows share one date or timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellerlake.operators.joins import SALTS_PER_PARTITION
from tellerlake.session import shuffle_partitions

SAMPLES_PER_SLICE = 16

Scope = Literal["through", "before", "after", "whole"]


class RunningAggregate(NamedTuple):
    """A window aggregate that applies the function ``fold`` to ``value`` within a key.

    ``scope`` selects the frame: up to and including the current row, before it, after it, or all
    rows. Nulls are ignored. For a struct that starts with the sort columns, the ``max`` before a
    row is its predecessor and the ``min`` after it is its successor.
    """

    fold: Literal["sum", "max", "min"]
    value: Column
    scope: Scope = "through"

    def over(self, name: str) -> Column:
        return F.call_function(self.fold, name)

    def joined(self, within_slice: Column, cross_slice: Column) -> Column:
        if self.scope == "whole":
            return F.coalesce(cross_slice, within_slice)
        if self.fold == "sum":
            return F.coalesce(within_slice + cross_slice, within_slice, cross_slice)
        return (F.greatest if self.fold == "max" else F.least)(
            within_slice, cross_slice
        )


def _window_frame(
    keys: Sequence[str], order_by: Sequence[str], scope: Scope
) -> WindowSpec:
    # Spark evaluates a growing frame in linear time, but a shrinking frame in quadratic time.
    sort_cols = [F.desc(name) for name in order_by] if scope == "after" else order_by
    end = {"through": Window.currentRow, "whole": Window.unboundedFollowing}.get(
        scope, -1
    )
    return (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_sliced``, true for hot keys, and ``_slice``, a per-key index increasing in sort order."""
    num_slices = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    max_boundaries = 2 * num_slices
    stride = df.count() // (num_slices * SAMPLES_PER_SLICE) + 1
    keyed_df = df.withColumns(
        {"_hash": F.xxhash64(F.lit(0), *keys), "_point": F.struct(*order_by)}
    )
    boundaries_df = (
        keyed_df.filter(f"pmod(xxhash64(_hash, _point), {stride}) = 0")
        .withColumn(
            "_nth", F.row_number().over(Window.partitionBy("_hash").orderBy("_point"))
        )
        .filter(f"_nth % {SAMPLES_PER_SLICE} = 0")
        .orderBy("_hash", "_point")
        .limit(max_boundaries)
        .groupBy("_hash")
        .agg(F.sort_array(F.collect_list("_point")).alias("_cuts"))
    )
    # Binary search for the number of boundaries below the row. One projection per step keeps it in
    # generated code, which reads the broadcast array in place; a lambda would copy it for each row.
    keyed_df = keyed_df.join(F.broadcast(boundaries_df), "_hash", "left").withColumn(
        "_below", F.lit(0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        probe_sql = f"_below + {1 << power}"
        step_sql = f"if(get(_cuts, {probe_sql} - 1) < _point, {probe_sql}, _below)"
        keyed_df = keyed_df.withColumn("_below", F.expr(step_sql))
    indexed_df = keyed_df.selectExpr(
        *df.columns, "_cuts IS NOT NULL AS _sliced", "_below"
    )
    # The generator stops the optimizer from inlining the steps, which grows the plan exponentially.
    return indexed_df.selectExpr(
        "* EXCEPT (_below)", "explode(array(_below)) AS _slice"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column per measure. ``order_by`` is ascending, nulls first, and must be unique per key.

    ``df`` is read several times, so it should be materialized; see ``materialize``.
    """
    values_df = assign_slices(df, keys, order_by).withColumns(
        {n: m.value for n, m in measures.items()}
    )
    slice_keys = [*keys, "_slice"]
    within_slice = {
        n: m.over(n).over(_window_frame(slice_keys, order_by, m.scope))
        for n, m in measures.items()
    }

    def aggregate_across_slices(name: str, measure: RunningAggregate) -> Column:
        scope = "before" if measure.scope == "through" else measure.scope
        return (
            measure.over(name).over(_window_frame(keys, ["_slice"], scope)).alias(name)
        )

    # One row per slice, so the boundary limit also caps the size of this broadcast.
    cross_slice_df = (
        values_df.filter("_sliced")
        .groupBy(*slice_keys)
        .agg(*[measure.over(name).alias(name) for name, measure in measures.items()])
        .select(
            F.struct(*slice_keys).alias("_piece"),
            F.struct(
                *[aggregate_across_slices(*item) for item in measures.items()]
            ).alias("_others"),
        )
    )
    return (
        values_df.withColumns(within_slice | {"_piece": F.struct(*slice_keys)})
        .join(F.broadcast(cross_slice_df), "_piece", "left")
        .withColumns(
            {n: m.joined(F.col(n), F.col(f"_others.{n}")) for n, m in measures.items()}
        )
        .drop("_piece", "_slice", "_sliced", "_others")
    )
