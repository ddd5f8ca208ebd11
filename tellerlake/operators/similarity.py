"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.joins import find_hot_keys, salted_join
from tellerlake.sources.scratch import materialize


def _hash_gap_patterns(hashed_df: DataFrame) -> DataFrame:
    """Hash each gap ``pattern`` of a ``spelling``, in time linear in the length of the text.

    Characters before the gap are hashed with their offset from the start, and those after it with
    their offset from the end. The prefix and suffix hashes of every gap are then cumulative XORs.
    """
    # The trailing empty match represents the gap after the last character.
    characters_df = (
        hashed_df.select("spelling", "block", "text")
        .distinct()
        .selectExpr(
            "spelling",
            "xxhash64(block) AS block",
            "crc32(text) AS checksum",
            "length(text) AS length",
            "regexp_extract_all(text, '(?s).?', 0) AS characters",
        )
        .selectExpr(
            "* EXCEPT (characters)", "posexplode(characters) AS (place, character)"
        )
        .withColumn("leading", F.xxhash64("character", "place"))
        .withColumn(
            "trailing", F.xxhash64("character", F.col("length") - F.col("place"))
        )
    )
    text_window = Window.partitionBy("spelling", "block", "checksum").orderBy("place")
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_xor = F.coalesce(F.bit_xor("trailing").over(prefix_window), F.lit(0))
    partial_hashes = {
        "before": F.coalesce(F.bit_xor("leading").over(prefix_window), F.lit(0)),
        "rest": F.bit_xor("trailing").over(full_window).bitwiseXOR(preceding_xor),
    }
    suffix_expr = (
        "explode(if(place = length, array(rest), array(rest, rest ^ `trailing`)))"
    )
    return (
        characters_df.withColumns(partial_hashes)
        .withColumn("after", F.expr(suffix_expr))
        .select(F.xxhash64("block", "before", "after").alias("pattern"), "spelling")
    )


def _find_candidate_pairs(hashed_df: DataFrame) -> DataFrame:
    """Return pairs of ``spelling`` hashes that share a pattern, plus self-pairs for duplicates.

    A pattern is a text with one gap, either replacing a character or inserted between two. Distinct
    texts share a pattern if and only if they are one edit apart, so the cost of a large block is
    bounded by its true matches.
    """
    patterns = _hash_gap_patterns(hashed_df).hint("merge")
    matches_df = patterns.toDF("pattern", "one").join(
        patterns.toDF("pattern", "other"), "pattern"
    )
    duplicates_df = hashed_df.groupBy("spelling").count().filter("count > 1")
    return (
        matches_df.filter("one < other")
        .select("one", "other")
        .distinct()
        .union(duplicates_df.select("spelling", "spelling"))
    )


def pairs_within_one_edit(
    df: DataFrame, key_col: str, block_col: str, text_col: str
) -> DataFrame:
    """Return all pairs of rows with the same blocking key and texts within edit distance 1.

    The result holds both rows as structs ``a`` and ``b``, ordered by the unique ``key_col``, and
    their Levenshtein ``distance``. An edit inserts, deletes or replaces one code point.
    """
    hashed_df = materialize(
        df.dropna(subset=[block_col, text_col]).selectExpr(
            f"xxhash64({block_col}, {text_col}) AS spelling",
            f"{block_col} AS block",
            f"{text_col} AS text",
            "struct(*) AS member",
        )
    )
    records_df = hashed_df.select("spelling", "member")
    hot_keys = find_hot_keys(records_df, ["spelling"])
    left_df = salted_join(
        records_df.toDF("one", "x"),
        _find_candidate_pairs(hashed_df),
        ["one"],
        "inner",
        "x",
        hot_keys,
    )
    pairs_df = salted_join(
        left_df, records_df.toDF("other", "y"), ["other"], "inner", "x", hot_keys
    )
    in_order = f"x.{key_col} < y.{key_col}"
    return (
        pairs_df.filter(f"one != other OR {in_order}")
        .selectExpr(
            f"if({in_order}, x, y) AS a",
            f"if({in_order}, y, x) AS b",
            f"levenshtein(x.{text_col}, y.{text_col}, 1) AS distance",
        )
        .filter(F.expr(f"distance >= 0 AND a.{block_col} = b.{block_col}"))
    )
