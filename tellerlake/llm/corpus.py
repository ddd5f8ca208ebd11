"""Column expressions and join helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Java regex checks listed characters with one table lookup, but needs a separate call per range.
WHITESPACE = r" \t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITESPACE}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def extract_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the text.

    The hash distinguishes rows with null or duplicate ids. The key is stable across task retries.
    """
    # Make the hash nullable so that stored and newly computed keys have the same type. Otherwise
    # joining them would need a cast that invalidates their partitioning.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns with the same names."""
    temp_col = unused_column_name(df)
    # Using explode stops the optimizer from re-evaluating the struct for each field or filter.
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame, findings: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of ``build_struct(finding)``.

    ``findings`` must have at most one row per ``key``, which is a document's ``row_key``. The
    finding is null for unmatched documents.
    """
    key_col = unused_column_name(docs)
    keyed = docs.withColumn(key_col, row_key())
    finding_col = unused_column_name(keyed)
    packed = findings.select("key", F.struct(*findings.drop("key").columns)).toDF(
        key_col, finding_col
    )
    return with_struct_fields(
        keyed.join(packed, key_col, "left"), build_struct(F.col(finding_col))
    ).drop(key_col, finding_col)
