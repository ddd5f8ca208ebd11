"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tellerlake.names import working

_ROW_NUMBER = working("place")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Nulls form one group.

    ``order_by`` holds SQL sort expressions, such as ``"amount DESC"``. Spark turns a filtered
    ``row_number`` into a group limit before the shuffle, so each input task emits at most ``n``
    rows per key and a hot key cannot overload the receiving task.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_sql} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Unlike ``min_by`` on a struct, this allows column pruning."""
    return top_n_per_key(df, keys, order_by, 1, _ROW_NUMBER).drop(_ROW_NUMBER)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(df, keys, [f"{name} DESC" for name in order_by])
