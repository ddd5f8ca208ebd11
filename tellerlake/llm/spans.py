"""Utilities for arrays of word spans, stored as zero-based, half-open ``[start, end)`` ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.llm.corpus import let, extract_matches


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        # Starts and ends are sorted independently, so a start past the previous end marks a gap.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge_sorted_bounds(starts, ends)
        ),
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must already be merged."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words covered by merged ``spans``, along with their trailing separators.

    ``separators`` is the body of a regex character class, without the brackets.
    """

    def join_uncovered_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(tokens))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.concat_ws("", F.flatten(gaps))

    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    tokens = extract_matches(text, f"[^{separators}]+[{separators}]*")
    return F.when(
        F.size(spans) > 0, F.concat(prefix, let(tokens, join_uncovered_tokens))
    ).otherwise(text)
