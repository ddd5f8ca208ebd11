"""A Bloom filter for prefiltering rows against a large set of values without shuffling the rows.

When few rows match, only those candidates need an exact join. The filter's size is bounded: adding
values raises the false positive rate, but there are never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.names import working

BLOOM_WORDS = 1 << 20

_HASH, _WORD, _BITS, _SUSPECT = map(working, ("value_hash", "word", "bits", "suspect"))
_WORD_INDEX_SQL = f"pmod({_HASH}, {BLOOM_WORDS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {n}) & 63))" for n in (40, 46, 52)
)


def build_bloom_filter(*value_dfs: DataFrame) -> DataFrame:
    """Build a filter of at most ``BLOOM_WORDS`` rows from single-column DataFrames, nulls included."""
    hash_dfs = [values.select(F.xxhash64("*").alias(_HASH)) for values in value_dfs]
    word_groups = reduce(DataFrame.union, hash_dfs).groupBy(
        F.expr(_WORD_INDEX_SQL).alias(_WORD)
    )
    return word_groups.agg(F.bit_or(F.expr(_BIT_MASK_SQL)).alias(_BITS))


def sift(
    rows: DataFrame, values: Iterable[Column], prints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches on any of ``values`` and definite non-matches.

    ``prints`` is the materialized output of ``build_bloom_filter``. Each value must have the same
    data type as when it was added to the filter.
    """
    might_match = F.expr(
        f"{_SUSPECT} OR ({_BITS} & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})"
    )
    rows = rows.withColumn(_SUSPECT, F.lit(False))
    for value in values:
        rows = (
            rows.withColumn(_HASH, F.xxhash64(value))
            .join(F.broadcast(prints), F.expr(f"{_WORD_INDEX_SQL} = {_WORD}"), "left")
            .withColumn(_SUSPECT, might_match)
            .drop(_HASH, _WORD, _BITS)
        )
    return rows.filter(_SUSPECT).drop(_SUSPECT), rows.filter(f"NOT {_SUSPECT}").drop(
        _SUSPECT
    )
