"""Corpus sharding that minimizes the largest shard, using only built-in Spark expressions.

Identical texts form a group that is never split. Groups are sorted by digest, which shuffles the
corpus deterministically, and each shard is a contiguous digest range. A binary search finds the
minimum capacity at which greedy packing fits all groups into the shards.

The search never collects all groups. It uses the total size per digest prefix (a cell), relaxing
the problem so that a cell can be split anywhere. Spark then expands only the cells that were split.
Once every split falls on a cell boundary, the relaxation is exact and the capacity is optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import text_or_empty
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.sources.scratch import materialize

# A cell has at most 16 ** 3 children, which bounds the rows collected per split in each iteration.
CELL_DIGITS = 3


class _Cell(NamedTuple):
    prefix: str
    size: int
    atomic: bool


def _text_digest() -> Column:
    return F.substring(F.sha2(text_or_empty(), 256), 1, 32)


def _expand_cells(sizes: DataFrame, prefixes: set[str], digits: int) -> list[_Cell]:
    """Return the child cells of the cells with the given prefixes."""
    child_prefixes = [
        F.when(
            F.substring("digest", 1, length).isin(sorted(prefixes)),
            F.substring("digest", 1, length + digits),
        )
        for length in set(map(len, prefixes))
    ]
    cells = (
        sizes.withColumn("prefix", F.coalesce(*child_prefixes))
        .filter("prefix IS NOT NULL")
        .groupBy("prefix")
        .agg(F.sum("size"), F.min("digest") == F.max("digest"))
    )
    return [_Cell(*row) for row in cells.collect()]


def _find_optimal_splits(
    cells: Sequence[_Cell], num_shards: int
) -> list[tuple[_Cell, bool]]:
    """Return the cell at each split point at minimum capacity, and whether the cell is split."""
    offsets = [0, *accumulate(cell.size for cell in cells)]

    def try_pack(capacity: int) -> list[int] | None:
        splits = [0]
        while len(splits) <= num_shards:
            end = splits[-1] + capacity
            i = bisect_right(offsets, end) - 1
            if i < len(cells) and cells[i].atomic:
                end = offsets[i] if offsets[i] > splits[-1] else offsets[i + 1]
            if end >= offsets[-1]:
                return splits[1:]
            splits.append(end)
        return None

    min_capacity = bisect_left(
        range(offsets[-1]), True, key=lambda size: try_pack(size) is not None
    )
    split_points = [
        (bisect_right(offsets, split) - 1, split) for split in try_pack(min_capacity)
    ]
    return [(cells[i], split > offsets[i]) for i, split in split_points]


def _compute_boundaries(sizes: DataFrame, num_shards: int, digits: int) -> list[str]:
    cells, prefixes_to_expand = [], {""}
    while prefixes_to_expand:
        unsplit_cells = [
            cell for cell in cells if cell.prefix not in prefixes_to_expand
        ]
        cells = sorted(unsplit_cells + _expand_cells(sizes, prefixes_to_expand, digits))
        splits = _find_optimal_splits(cells, num_shards)
        prefixes_to_expand = {cell.prefix for cell, is_split in splits if is_split}
    return [cell.prefix for cell, _ in splits]


def _assign_shard(
    digest: Column, boundaries: Sequence[str], first_shard: int = 0
) -> Column:
    if not boundaries:
        return F.lit(first_shard)
    middle = len(boundaries) // 2
    left = _assign_shard(digest, boundaries[:middle], first_shard)
    right = _assign_shard(digest, boundaries[middle + 1 :], first_shard + middle + 1)
    return F.when(digest < boundaries[middle], left).otherwise(right)


class ShardPlan(NamedTuple):
    """The starting digest prefix of each shard after the first, and the row-to-shard manifest."""

    boundaries: list[str]
    manifest: DataFrame


def plan_shards(
    docs: DataFrame, num_shards: int, cell_digits: int = CELL_DIGITS
) -> ShardPlan:
    """Build a plan whose manifest drops ``text`` and adds ``size``, ``shard`` and ``slot`` per row.

    Size is the text's UTF-8 byte length plus one for a separator. Slots start at 0 in each shard,
    ordered by digest and then id, nulls first. An oversized group gets its own shard, and capacity
    is then minimized over the rest. Trailing shards stay empty if they would not reduce it.

    Null and empty texts form one group, with size 1 per row. Long texts are never split. Duplicate
    rows get consecutive slots. Existing columns with these names are overwritten, and empty input
    gives an empty manifest.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sizes = materialize(
        docs.select(
            F.expr("struct(* EXCEPT (text))").alias("row"),
            "doc_id",
            _text_digest().alias("digest"),
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        )
    )
    boundaries = _compute_boundaries(sizes, num_shards, cell_digits)
    ranked = with_running_aggregates(
        sizes.withColumn("shard", _assign_shard(F.col("digest"), boundaries)),
        ["shard"],
        ["digest", "doc_id"],
        rank=RunningAggregate("sum", F.lit(1)),
    )
    row = (
        F.col("row").withField("size", F.col("size")).withField("shard", F.col("shard"))
    )
    manifest = ranked.select(
        row.withField("slot", F.col("rank") - 1).alias("row")
    ).select("row.*")
    return ShardPlan(boundaries, manifest)


def write_shards(docs: DataFrame, plan: ShardPlan, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted in slot order."""
    sort_cols = ["shard", _text_digest(), "doc_id"]
    sharded = docs.withColumn("shard", _assign_shard(_text_digest(), plan.boundaries))
    sorted_docs = sharded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
