"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

1. Suffixes are counted by prefix code. A suffix with a unique code is a leaf with no deep
   ancestor, so it is filtered out.
2. Each remaining suffix is assigned the shortest prefix whose partition fits in one task's memory.
   Frequent word sequences therefore get long prefixes, and rare ones get short prefixes.
3. The words around each suffix are shuffled by prefix. Each group builds its own subtree, whose
   deep internal nodes are the repeats; see ``suffix_trees``.
4. A prefix that is still skewed at full length, e.g. from license text, is salted into pieces. Each
   piece emits its distinct windows, which a second pass groups using the whole window as prefix.

Hashes are only used for partitioning. Repeats are matched on the words themselves and are exact.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.llm.batches import chunked_udf
from tellerlake.llm.corpus import (
    WHITESPACE,
    WORD_PATTERN,
    extract_matches,
    row_key,
    text_or_empty,
    join_findings,
)
from tellerlake.llm.spans import count_covered_words, remove_spans, merge_spans
from tellerlake.llm.suffix_trees import (
    ANCHORS_TYPE,
    CODE_DIGITS,
    DIGIT_BITS,
    anchors,
    find_repeats_in_group,
)
from tellerlake.operators.joins import lookup
from tellerlake.session import shuffle_partitions
from tellerlake.sources.scratch import materialize, materialize_and_discard

WINDOW_WORDS = 35
MAX_GROUP_SUFFIXES = 30_000
# Groups shrink below the memory limit to give every task work, but not below this size.
SMALL_GROUP_SIZE = 1_000


def _prefix(digits_col: str) -> Column:
    return F.expr(
        f"shiftright(code, int({DIGIT_BITS} * ({CODE_DIGITS} - {digits_col})))"
    )


def partition_by_prefix(counts: DataFrame, capacity: int) -> DataFrame:
    """Map each ``code`` to its shortest ``prefix`` with a total ``count`` of at most ``capacity``,
    or else to the full code and the number of ``pieces`` it needs. The result is materialized.
    """
    lengths = F.explode(F.lit(list(range(CODE_DIGITS))))
    prefixes = counts.withColumn("digits", lengths).withColumn(
        "prefix", _prefix("digits")
    )
    totals = prefixes.groupBy("prefix").agg(F.sum("count").alias("total"))
    oversized = materialize(totals.filter(F.col("total") > capacity))
    # Ancestors of an oversized prefix are oversized too, so their count gives the prefix length.
    groups = (
        lookup(prefixes, oversized, ["prefix"], spread_by="code")
        .groupBy("code", "count")
        .agg(F.count("total").alias("digits"))
        .select("code", _prefix("digits"), F.ceil(F.col("count") / capacity))
        .toDF("code", "prefix", "pieces")
    )
    return materialize_and_discard([oversized], groups)


def _assign_suffix_groups(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return the ``suffixes`` per ``key`` that may be part of a repeat, each with its ``group``."""
    anchor_col = chunked_udf(partial(anchors, window), ANCHORS_TYPE)("text")
    suffixes = materialize(texts.select("key", F.inline(anchor_col)))
    counts = materialize(suffixes.groupBy("code").count().filter("count > 1"))
    suffixes_per_task = (
        counts.agg(F.sum("count")).first()[0] or 0
    ) // shuffle_partitions(texts.sparkSession)
    groups = partition_by_prefix(
        counts, min(group_suffixes, max(suffixes_per_task, SMALL_GROUP_SIZE))
    )
    group_id = F.xxhash64("prefix", F.pmod(F.xxhash64("key", "start"), F.col("pieces")))
    assignments = (
        lookup(suffixes, groups, ["code"], "inner", spread_by="key")
        .withColumns({"group": group_id, "piece": F.col("pieces") > 1})
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("group", "piece", "start", "lead", "length")).alias(
                "suffixes"
            )
        )
    )
    return materialize_and_discard([suffixes, counts, groups], assignments)


def _search_groups(leaves: DataFrame, window: int) -> DataFrame:
    span_fields = StructType.fromDDL("start int, end int, fragment string")
    schema = StructType([leaves.schema["key"], *span_fields])
    groups = leaves.groupBy("group")
    return groups.applyInArrow(
        lambda group: find_repeats_in_group(window, group), schema
    )


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = MAX_GROUP_SUFFIXES,
) -> DataFrame:
    """Materialize the ``key`` and merged ``spans`` of each document with a repeated window."""
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    assignments = _assign_suffix_groups(texts, window, group_suffixes)
    fragment = F.expr("concat_ws(' ', slice(words, start + 1, length))").alias(
        "fragment"
    )
    # Two copies of a row are enough to detect a repeat, and more would exceed the group capacity.
    row_number = F.expr("row_number() OVER (PARTITION BY key ORDER BY key)")
    capped_texts = texts.withColumn("copy", row_number).filter("copy <= 2")
    # Materialize here to release the full-corpus shuffle before the fragment shuffle starts.
    candidates = materialize_and_discard(
        [assignments], capped_texts.join(assignments, "key")
    )
    leaves = (
        candidates.withColumn(
            "words", F.explode(F.array(extract_matches(F.col("text"))))
        )
        .select("key", "words", F.inline("suffixes"))
        .select("group", "piece", "key", "start", "lead", fragment)
    )
    first_pass = materialize_and_discard([candidates], _search_groups(leaves, window))
    spans = first_pass.filter("fragment IS NULL")
    unresolved = first_pass.filter("fragment IS NOT NULL")
    if n_windows := unresolved.count():
        group_id = F.pmod(
            F.xxhash64("fragment"), F.lit(math.ceil(n_windows / SMALL_GROUP_SIZE))
        )
        second_pass_cols = {"group": group_id, "piece": F.lit(False), "lead": F.lit(0)}
        spans = spans.union(
            _search_groups(unresolved.withColumns(second_pass_cols), window)
        )
    merged_spans = merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    return materialize_and_discard([first_pass], spans.groupBy("key").agg(merged_spans))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = MAX_GROUP_SUFFIXES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs elsewhere in the corpus.

    All occurrences are removed, even within one document, and the remaining whitespace is kept.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``. ``group_suffixes``
    bounds the leaves per subtree and does not affect the result.

    Null texts and texts shorter than a window are unchanged. Long texts are searched in full.
    Duplicate rows count as repeats, and different texts with null or equal ids stay separate.
    Existing columns with these names are overwritten, and empty input gives empty output.
    """

    def build_output(result: Column) -> Column:
        spans = F.coalesce(result["spans"], F.array())
        return F.struct(
            remove_spans(F.col("text"), spans, WHITESPACE).alias("text"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("n_words"),
            count_covered_words(spans).alias("n_removed"),
            spans.alias("removed_spans"),
        )

    return join_findings(docs, find_repeats(docs, window, group_suffixes), build_output)
