"""Detect and remove benchmark contamination in training text using only built-in expressions.

Hashes of the benchmark's word windows (n-grams) are broadcast, and corpus windows are looked up
map-side, so only hash matches leave the scan stage. These candidates are then compared word for
word to rule out false positives from hash collisions.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import (
    extract_matches,
    row_key,
    unused_column_name,
    text_or_empty,
    join_findings,
)
from tellerlake.llm.spans import count_covered_words, remove_spans, merge_spans, span
from tellerlake.operators.joins import lookup
from tellerlake.sources.scratch import materialize, materialize_and_discard

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_WINDOWS = 2_000_000

# All non-alphanumeric ASCII characters separate words. Listing them matches faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def _normalized_words() -> Column:
    return extract_matches(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), _WORD_PATTERN
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct word ``window`` with its ``item_ids``.

    An item shorter than ``window_words`` forms a single window.
    """
    items = benchmark.select("item_id", _normalized_words().alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document ``window`` whose hash matches one in ``windows``, with its ``start``."""
    # Prefilter on the first word, and only try the lengths of the windows that start with it.
    prefixes = windows.select(
        F.xxhash64(F.col("window")[0]), F.size("window")
    ).distinct()
    hashes = windows.select(F.xxhash64("window").alias("wanted"))
    return (
        docs.select(row_key().alias("key"), _normalized_words().alias("words"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(prefixes.toDF("opening", "length")),
            F.expr("xxhash64(word) = opening"),
        )
        .withColumn("window", F.expr("slice(words, start + 1, length)"))
        .selectExpr("key", "size(words) AS n_words", "start", "window")
        .join(F.broadcast(hashes), F.expr("xxhash64(window) = wanted"), "left_semi")
    )


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    threshold_percent: float,
    broadcast_windows: int,
) -> DataFrame:
    """Return ``spans``, ``item_ids`` and ``contaminated`` for each document ``key`` with a hit."""
    windows = materialize(benchmark_windows(benchmark, window_words))
    n_buckets = max(math.ceil(windows.count() / broadcast_windows), 1)
    candidates = [
        materialize(
            _find_candidate_windows(
                docs, windows.filter(f"pmod(xxhash64(window), {n_buckets}) = {bucket}")
            )
        )
        for bucket in range(n_buckets)
    ]
    confirmed = lookup(
        reduce(DataFrame.union, candidates),
        windows,
        ["window"],
        "inner",
        spread_by="key",
    )
    aggregated = confirmed.groupBy("key", "n_words").agg(
        merge_spans(
            F.collect_set(span(F.col("start"), F.col("start") + F.size("window")))
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))),
    )
    hits = aggregated.toDF("key", "n_words", "spans", "item_ids")
    contaminated = 100 * count_covered_words(
        F.col("spans")
    ) >= threshold_percent * F.col("n_words").cast("long")
    return materialize_and_discard(
        [windows, *candidates], hits.withColumn("contaminated", contaminated)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores ASCII case and punctuation.
    A word is a hit if it falls in a window that matches a benchmark item. A document is
    contaminated if it has a hit and at least ``threshold_percent`` of its words are hits. Spans use
    zero-based word offsets. About ``broadcast_windows`` hashes are broadcast at a time, so a larger
    benchmark requires multiple scans.

    Null or empty text has no words and matches nothing, in either input. Items with a null id still
    match but are omitted from ``item_ids``, and duplicate items are listed once. Long texts are not
    truncated. Each row is evaluated on its own text, regardless of id or duplicates. Existing
    columns with these names are overwritten. Empty ``docs`` produces no rows, and an empty
    ``benchmark`` produces no hits.
    """

    def build_hit_summary(hit: Column) -> Column:
        spans = F.coalesce(hit["spans"], F.array())
        return F.struct(
            count_covered_words(spans).alias("n_hit"),
            spans.alias("hit_spans"),
            F.coalesce(hit["item_ids"], F.array()).alias("item_ids"),
            hit["contaminated"].eqNullSafe(True).alias("contaminated"),
        )

    hits = _find_hits(
        docs, benchmark, window_words, threshold_percent, broadcast_windows
    )
    docs_with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    return join_findings(docs_with_counts, hits, build_hit_summary)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    hits = _find_hits(
        docs, benchmark, window_words, threshold_percent, broadcast_windows
    )
    key_col = unused_column_name(docs)
    contaminated_keys = hits.filter("contaminated").select("key").toDF(key_col)
    return docs.join(contaminated_keys, row_key() == F.col(key_col), "left_anti")


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove ``hit_spans`` from each text in ``find_contamination`` output, keeping all rows."""
    return annotated_docs.withColumn(
        "text", remove_spans(F.col("text"), F.col("hit_spans"), _SEPARATORS)
    )
