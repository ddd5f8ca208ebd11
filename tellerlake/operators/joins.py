"""Equi-joins that handle skewed join keys on the larger side."""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.names import working
from tellerlake.session import estimate_shuffle_partitions

SAMPLE_RATE = 0.01
# Salt buckets are hash-partitioned, so several small ones per partition balance better than one.
SALTS_PER_PARTITION = 4
# A key can take as little as one byte on disk, but over a hundred in a hash table.
MOST_BROADCAST_KEYS = 1_000_000

_SALT, _TAKEN = working("salt"), working("taken")


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's inputs. Unknown sizes yield a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is known to be within the session's broadcast threshold.

    Input size is an upper bound for a filtered, deduplicated or aggregated table. Spark's estimate
    accounts for column pruning, but multiplies sizes at every join. Only one of the two has to fit.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_input_bytes(table) <= threshold:
        return True
    return _estimated_bytes(table._jdf.queryExecution().optimizedPlan()) <= threshold


def exceeds_broadcast_limit(keys: DataFrame) -> bool:
    """Return whether materialized, distinct keys are too many to broadcast, even if small on disk.

    The count is skipped when the input size in bytes is no greater than the key limit.
    """
    return (
        estimate_input_bytes(keys) > MOST_BROADCAST_KEYS
        and keys.count() > MOST_BROADCAST_KEYS
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key too frequent for one task to the number of salt buckets it needs.

    Frequencies are estimated from a sample. They affect only partitioning, never the join result.
    """
    counts_df = (
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(SAMPLE_RATE, seed=0)
        .rollup("key_hash")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "key_hash")
    )
    # A hot key spans more than one equal-sized bucket, so there are fewer hot keys than buckets.
    num_buckets = SALTS_PER_PARTITION * estimate_shuffle_partitions(
        rows.sparkSession, estimate_input_bytes(rows)
    )
    sample_counts = dict(counts_df.take(num_buckets + 1))
    bucket_size = sample_counts.pop(None, 0) / num_buckets
    return {
        key: math.ceil(count / bucket_size)
        for key, count in sample_counts.items()
        if count > bucket_size
    }


def _salt(keys: Sequence[str], spread_by: str, salt_counts: dict[int, int]) -> Column:
    """Build a salt that splits a key's rows across buckets, or replicates them if its count is negative."""
    key_hash = F.xxhash64(*keys)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    # Map lookups are linear scans, so check set membership first to skip them for non-skewed keys.
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    # The salt is deterministic, so a retried task assigns its rows to the same buckets.
    salt = F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    if min(salt_counts.values()) > 0:
        return salt
    return F.explode(
        F.when(num_salts > 0, F.array(salt)).otherwise(
            F.sequence(F.lit(0), -num_salts - 1)
        )
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    salt_counts: dict[int, int],
    table_spread_by: str | None = None,
) -> DataFrame:
    """Join with hot keys salted in ``rows`` and their ``table`` matches replicated to every bucket.

    A negative salt count swaps the two roles for that key, which is only valid for an inner join.
    """
    if not salt_counts:
        return rows.join(table, list(keys), how)
    negated_counts = {key: -count for key, count in salt_counts.items()}
    left_df = rows.withColumn(_SALT, _salt(keys, spread_by, salt_counts))
    right_df = table.withColumn(
        _SALT, _salt(keys, table_spread_by or keys[0], negated_counts)
    )
    return left_df.join(right_df, [*keys, _SALT], how).drop(_SALT)


def skew_inner_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join with skew on either side. Each hot key is salted on its more skewed side."""
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), list(keys))
    salt_counts = find_hot_keys(left_df, keys)
    salt_counts |= {
        key: -n
        for key, n in find_hot_keys(right_df, keys).items()
        if n > salt_counts.get(key, 0)
    }
    return salted_join(
        left_df, right_df, keys, "inner", spread_by[0], salt_counts, spread_by[1]
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
    no_larger_than: DataFrame | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    ``spread_by`` is the column to derive the salt from, and should vary within a key, like a row id.
    If given, ``skewed_like`` is sampled for hot keys, to avoid computing an expensive input twice.
    If given, ``no_larger_than`` (such as the table's unfiltered source) is used to estimate the size.
    ``shuffle`` disables broadcasting regardless of the estimate. Null keys never match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if shuffle:
        table = table.hint("merge")
    elif fits_broadcast(table if no_larger_than is None else no_larger_than):
        return rows.join(F.broadcast(table), list(keys), how)
    if rows.isStreaming and skewed_like is None:
        raise ValueError(
            "A stream cannot be sampled: give skewed_like, or join batch by batch"
        )
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != table.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} must have one type on both sides to be hashed alike"
            )
    salt_counts = find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    return salted_join(rows, table, keys, how, spread_by, salt_counts)


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose unique key is not in ``others``, treating nulls as equal."""
    join_key = F.struct(*keys)
    return rows.join(
        others.select(join_key.alias(_TAKEN)), join_key == F.col(_TAKEN), "left_anti"
    )


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that a foreign key can reference."""
    return rows.select(key).dropna().distinct()


def flag_key_exists(
    rows: DataFrame, parent_df: DataFrame, key: str, flag_col: str, **lookup_kwargs
) -> DataFrame:
    """Add ``flag_col``, true where ``key`` exists in ``parent_df``, and the other parent columns.

    Parent keys must be unique; see ``distinct_keys``. ``lookup_kwargs`` are passed to ``lookup``.
    """
    joined_df = lookup(
        rows, parent_df.selectExpr("*", f"true AS {flag_col}"), [key], **lookup_kwargs
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())
