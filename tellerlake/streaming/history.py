"""SCD type 2 history with validity periods, built from changes that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.dedup import last_per_key
from tellerlake.operators.joins import lookup
from tellerlake.operators.ordered import RunningAggregate, with_running_aggregates
from tellerlake.sources.scratch import staged
from tellerlake.sources.tables import AppendTable
from tellerlake.streaming.revisions import ChangelogTable
from tellerlake.streaming.runner import drain

VALID_FROM = "valid_from"


class Scd2History:
    """SCD type 2 history of the ``tracked`` columns for each non-null ``key``.

    A change takes effect at its ``valid_from``, with ties broken by the highest ``sequence``.
    All changes are retained, including no-op updates, because a late-arriving change dated just
    before a no-op update can turn that update into a new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        tracked: Sequence[str],
        sequence: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.tracked = tracked
        self.sequence = sequence
        self._changes = AppendTable(spark, f"{path}/changes")
        self._versions = ChangelogTable(spark, f"{path}/versions", order_by=key)

    def follow(self, changes: DataFrame) -> None:
        """Merge the changes that have arrived on the stream since the last call."""
        projected = changes.select(self.key, *self.tracked, VALID_FROM, *self.sequence)
        drain(projected, f"{self.path}/progress", self.merge)

    def read(self) -> DataFrame:
        return self._versions.read()

    def merge(self, changes: DataFrame, load_id: str) -> None:
        """Store a batch of changes and recompute the versions of the affected keys."""
        self._changes.append(changes, load_id)
        affected_keys = self._changes.only_load(load_id).select(self.key).distinct()

        def filter_affected(df: DataFrame, spread_by: str = VALID_FROM) -> DataFrame:
            return lookup(
                df, affected_keys, [self.key], "left_semi", spread_by=spread_by
            )

        candidates = filter_affected(self._changes.read(), self.sequence[-1])
        deduplicated = last_per_key(candidates, [self.key, VALID_FROM], self.sequence)
        with staged(self.spark, deduplicated) as states:
            with staged(self.spark, self._differing(states)) as version_starts:
                old_versions = self._versions.before(load_id, filter_affected)
                self._versions.revise(
                    load_id, old_versions, self._numbered(version_starts)
                )

    def _differing(self, states: DataFrame) -> DataFrame:
        details = F.struct(*self.tracked)
        previous = RunningAggregate(
            "max", F.struct(VALID_FROM, details.alias("details")), "before"
        )
        with_previous = with_running_aggregates(
            states, [self.key], [VALID_FROM], previous=previous
        )
        changed = with_previous.filter(~details.eqNullSafe(F.col("previous.details")))
        return changed.select(self.key, *self.tracked, VALID_FROM)

    def _numbered(self, version_starts: DataFrame) -> DataFrame:
        return with_running_aggregates(
            version_starts,
            [self.key],
            [VALID_FROM],
            version=RunningAggregate("sum", F.lit(1)),
            valid_to=RunningAggregate("min", F.col(VALID_FROM), "after"),
        ).select(
            self.key,
            *self.tracked,
            F.col("version").cast("int"),
            VALID_FROM,
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
