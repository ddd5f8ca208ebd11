"""Clean and validate raw records. The same plans serve full-history and incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import to_utc_date
from tellerlake.functions.parsing import require_parsed
from tellerlake.functions.text import quoted
from tellerlake.names import working
from tellerlake.operators.joins import flag_key_exists
from tellerlake.operators.validation import validation_columns, validate
from tellerlake.plans.feeds import Feed

# Returns a parent feed's distinct clean keys, plus any columns for child rows to inherit.
ParentLookup = Callable[[Feed], DataFrame]

_PARENT_EXISTS = working("known")


def add_missing_columns(feed: Feed, df: DataFrame) -> DataFrame:
    """Add null string columns for feed columns that have not appeared in any source file yet."""
    missing = [name for name in feed.columns if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else df
    )


def clean(feed: Feed, raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize text and parse typed columns; unknown columns pass through.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """
    exprs = {name: feed.cleaned[name] for name, func in feed.columns.items() if func}
    if strict:
        exprs |= {
            name: require_parsed(F.col(name), exprs[name], name)
            for name in feed.typed_columns
        }
    return raw_df.withColumns(exprs)


def validate_feed(
    feed: Feed,
    cleaned_df: DataFrame,
    parent_lookup: ParentLookup,
    now: datetime,
    raw_by_feed: Mapping[Feed, DataFrame] | None = None,
    large_parents: Collection[Feed] = (),
) -> DataFrame:
    """Validate cleaned records against their parent keys and the feed's rules.

    ``raw_by_feed`` is only used for join planning. The feed's raw records are cheap to scan for
    skewed join keys, and a parent's raw records give an upper bound on the size of its clean table.
    Feeds in ``large_parents`` are never broadcast.
    """
    df, raw_by_feed = cleaned_df, raw_by_feed or {}
    for flag, parent in feed.parents.items():
        key = parent.key
        parent_df = parent_lookup(parent)
        join_hints = {"shuffle": parent in large_parents}
        if feed in raw_by_feed:
            join_hints["skewed_like"] = raw_by_feed[feed].select(
                feed.cleaned[key].alias(key)
            )
        if parent in raw_by_feed:
            join_hints["no_larger_than"] = raw_by_feed[parent].selectExpr(
                *parent_df.columns
            )
        df = flag_key_exists(df, parent_df, key, flag, spread_by="row_id", **join_hints)
    validated_df = validate(df, feed.rules, to_utc_date(now))
    if not feed.parents:
        return validated_df
    # Restore the column order, since the joins moved the join keys to the front.
    leading_cols = [*cleaned_df.columns, *validation_columns(feed.rules)]
    inherited_cols = [name for name in validated_df.columns if name not in leading_cols]
    return validated_df.selectExpr(*map(quoted, leading_cols + inherited_cols))


def find_missing_parent_keys(
    feed: Feed, cleaned_df: DataFrame, parent_lookup: ParentLookup
) -> list[DataFrame]:
    """Return the unmatched foreign keys for each parent feed. A null key counts as unmatched.

    Keys from both sides are unioned and grouped. With an anti-join, Spark could broadcast the whole
    parent table, or shuffle all child rows of a hot key to a single task.
    """

    def find_unmatched_keys(parent: Feed) -> DataFrame:
        child_keys = cleaned_df.select(parent.key, F.lit(False).alias(_PARENT_EXISTS))
        parent_keys = (
            parent_lookup(parent)
            .select(parent.key, F.lit(True).alias(_PARENT_EXISTS))
            .dropna()
        )
        keys = (
            child_keys.union(parent_keys)
            .groupBy(parent.key)
            .agg(F.max(_PARENT_EXISTS).alias(_PARENT_EXISTS))
        )
        return keys.filter(~F.col(_PARENT_EXISTS)).select(parent.key)

    return [find_unmatched_keys(parent) for parent in feed.parents.values()]


def validate_with_known_parents(
    feed: Feed, cleaned_df: DataFrame, now: datetime
) -> DataFrame:
    """Validate like ``validate_feed``, but skip the foreign key joins.

    The records must not reference any key returned by ``find_missing_parent_keys``.
    """
    flagged_df = cleaned_df.withColumns(dict.fromkeys(feed.parents, F.lit(True)))
    return validate(flagged_df, feed.rules, to_utc_date(now))
