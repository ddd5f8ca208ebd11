"""An interpretable logistic regression scorecard over categorical and binned features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import lookup
from tellerlake.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_and_discard,
)

# Smooth each level with enough base-rate pseudo-rows to contain this many minority-class labels.
PRIOR_EVENTS = 2


@dataclass(frozen=True)
class CategoricalFeature:
    """A column or ``sql`` expression of any cardinality, encoded as weight of evidence (WoE)."""

    name: str
    sql: str = ""

    def level(self) -> Column:
        return F.expr(f"coalesce(string({self.sql or self.name}), '')")

    def features(self) -> dict[str, Column]:
        return {self.name: F.col(self.name)}


@dataclass(frozen=True)
class BinnedFeature:
    """A numeric input encoded as one ``name>=threshold`` indicator per value in ascending ``steps``.

    Each threshold has its own coefficient, so the effect can be nonlinear and sparse bins are
    smoothed towards their neighbours.
    """

    name: str
    steps: Sequence[float]
    sql: str = ""

    def level(self) -> Column:
        value = self.sql or self.name
        return F.expr(
            " + ".join(f"if({value} >= {threshold}, 1, 0)" for threshold in self.steps)
        )

    def features(self) -> dict[str, Column]:
        thresholds = enumerate(self.steps)
        return {
            f"{self.name}>={threshold}": F.expr(f"double({self.name} > {i})")
            for i, threshold in thresholds
        }


def _level_log_odds(
    grouped_df: DataFrame, categorical_cols: Sequence[str], base_rate: float
) -> DataFrame:
    """Return ``odds`` per ``input`` and ``level``: its smoothed log-odds minus the overall log-odds."""
    prior = PRIOR_EVENTS / min(base_rate, 1 - base_rate)
    positives, negatives = (
        f"sum(rows * {share})" for share in ("label", "(1 - label)")
    )
    odds_ratio = f"({positives} / {base_rate}D + {prior}D) / ({negatives} / {1 - base_rate}D + {prior}D)"
    levels_df = grouped_df.unpivot(
        ["rows", "label"], list(categorical_cols), "input", "level"
    )
    return levels_df.groupBy("input", "level").agg(
        F.expr(f"round(ln({odds_ratio}), 6) AS odds")
    )


@dataclass(frozen=True)
class Scorecard:
    """A linear log-odds model with intercept ``base`` and coefficients ``points``.

    WoE values are kept in the ``levels`` table and joined to the input, so there is no limit on
    cardinality. Unseen levels contribute zero.
    """

    inputs: Sequence[CategoricalFeature | BinnedFeature]
    base: float
    levels: DataFrame | None = None
    points: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[CategoricalFeature | BinnedFeature],
        label_col: str,
        caution: float = 2.0,
    ) -> Scorecard:
        """Fit to a 0/1 ``label_col``. The L2 penalty is ``caution`` divided by the row count.

        Rows with identical levels are pre-aggregated, so the solver never iterates over raw rows.
        Single-class input gives a model that always predicts that class; empty input predicts 0.
        """
        groups = df.groupBy(
            *[feature.level().alias(feature.name) for feature in inputs]
        )
        grouped_df = materialize(
            groups.agg(F.count("*").alias("rows"), F.avg(label_col).alias("label"))
        )
        total, positives = grouped_df.selectExpr(
            "sum(rows)", "round(sum(rows * label))"
        ).first()
        if not positives or positives == total:
            discard_materialized(grouped_df)
            return cls((), math.inf if positives else -math.inf)

        categorical_cols = [
            feature.name
            for feature in inputs
            if isinstance(feature, CategoricalFeature)
        ]
        woe_df = (
            materialize(
                _level_log_odds(grouped_df, categorical_cols, positives / total)
            )
            if categorical_cols
            else None
        )
        scorecard = cls(inputs, 0.0, woe_df)
        vector = array_to_vector(F.array(*scorecard._features().values())).alias(
            "features"
        )
        train_df = materialize_and_discard(
            [grouped_df], scorecard._encoded(grouped_df).select("rows", "label", vector)
        )
        model = GeneralizedLinearRegression(
            family="binomial",
            weightCol="rows",
            regParam=caution / total,
            maxIter=25,
            tol=1e-3,
        ).fit(train_df)
        discard_materialized(train_df)
        weights = [round(float(weight), 6) for weight in model.coefficients]
        points = dict(zip(scorecard._features(), weights))
        return replace(scorecard, base=round(model.intercept, 6), points=points)

    def scored(
        self, df: DataFrame, output_cols: Sequence[str], probability_col: str
    ) -> DataFrame:
        """Return ``output_cols`` and each row's predicted probability as ``probability_col``."""
        levels_df = df.select(
            *output_cols,
            *[feature.level().alias(feature.name) for feature in self.inputs],
        )
        contributions = (
            value * self.points[name] for name, value in self._features().items()
        )
        probability = 1 / (1 + F.exp(-sum(contributions, F.lit(self.base))))
        return self._encoded(levels_df).select(
            *output_cols, probability.alias(probability_col)
        )

    def _features(self) -> dict[str, Column]:
        return {
            name: value
            for feature in self.inputs
            for name, value in feature.features().items()
        }

    def _encoded(self, df: DataFrame) -> DataFrame:
        """Replace each categorical level with its WoE value."""
        encoded_df = df.withColumn("row_hash", F.xxhash64("*"))
        for name in (
            feature.name
            for feature in self.inputs
            if isinstance(feature, CategoricalFeature)
        ):
            woe_df = self.levels.filter(F.col("input") == name).selectExpr(
                f"level AS {name}", "odds"
            )
            joined_df = lookup(
                encoded_df, woe_df, [name], spread_by="row_hash", skewed_like=df
            )
            encoded_df = joined_df.withColumn(
                name, F.coalesce("odds", F.lit(0.0))
            ).drop("odds")
        return encoded_df
