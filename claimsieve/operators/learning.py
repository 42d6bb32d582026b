"""Models for categorical features that use aggregations for training and lookup joins for prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    xxhash64,
)

from claimsieve.operators.joins import join_lookup
from claimsieve.operators.sketches import partition_group
from claimsieve.session import materialize

# Pseudocount added to each feature value's total, so that rare values get a lower vote weight.
VOTE_SMOOTHING = 1

# Approximate medians have a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 200


@dataclass(frozen=True)
class VotingClassifier:
    """Predicts one label per group by weighted vote. Each row votes for its feature value's most frequent label."""

    feature: str
    votes: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, df: DataFrame, feature: str, label: str) -> VotingClassifier:
        """Fit on rows with a non-null ``label``. A vote's weight is its smoothed training accuracy, scaled by 1000."""
        labelled_df = df.filter(col(label).isNotNull())
        counts = materialize(
            labelled_df.groupBy(feature, col(label).alias("_label")).count()
        )
        votes = (
            counts.groupBy(feature)
            .agg(
                expr("max(struct(count, _label)) as winner"),
                F.sum("count").alias("seen"),
            )
            .selectExpr(
                feature,
                "winner._label",
                f"1000 * winner.count div (seen + {VOTE_SMOOTHING}) as _weight",
            )
        )
        most_frequent = (
            counts.groupBy("_label")
            .sum("count")
            .orderBy(desc("sum(count)"), "_label")
            .first()
        )
        return cls(feature, votes, most_frequent["_label"] if most_frequent else None)

    def predict(
        self, df: DataFrame, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add each group's predicted label as ``output_col``. It is null only if no training rows were labelled."""
        df = df.withColumn("_group", xxhash64(*group_cols))
        group_labels = (
            join_lookup(df, self.votes, [self.feature], "inner")
            .groupBy("_group", "_label")
            .agg(F.sum("_weight").alias("support"))
            .groupBy("_group")
            .agg(expr("max(struct(support, _label))._label as _winner"))
        )
        prediction = coalesce("_winner", lit(self.fallback))
        return (
            join_lookup(df, group_labels, ["_group"])
            .withColumn(output_col, prediction)
            .drop("_group", "_winner")
        )


@dataclass(frozen=True)
class MedianEffectsRegressor:
    """Predicts a numeric target as an overall median plus one additive effect per feature. Robust to outliers."""

    baseline: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> MedianEffectsRegressor:
        """Fit each feature to the residuals of the previous ones. Pass ``features`` with the most predictive first.

        The input is scanned once; the rest of training uses the median of each combination of feature values.
        """
        median = percentile_approx("residual", 0.5, MEDIAN_ACCURACY)
        grouped = df.withColumn("residual", col(target)).groupBy(
            *features, partition_group()
        )
        partials = grouped.agg(median.alias("residual"), count("*").alias("rows"))
        residuals = materialize(
            partials.groupBy(*features).agg(
                expr("percentile(residual, 0.5, rows) as residual")
            )
        )
        baseline = residuals.agg(median).first()[0]
        residuals = residuals.withColumn(
            "residual", col("residual") - (baseline or 0.0)
        )
        effects = {}
        for feature in features:
            effects[feature] = materialize(
                residuals.groupBy(feature).agg(median.alias("_effect"))
            )
            residuals = join_lookup(residuals, effects[feature], [feature], stored=True)
            residuals = residuals.withColumn(
                "residual", expr("residual - nvl(_effect, 0)")
            ).drop("_effect")
        return cls(baseline, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. A null or unseen feature value has no effect."""
        df = df.withColumn(output_col, lit(self.baseline).cast("double"))
        for feature, effect in self.effects.items():
            df = join_lookup(df, effect, [feature], stored=True)
            df = df.withColumn(
                output_col, col(output_col) + expr("nvl(_effect, 0)")
            ).drop("_effect")
        return df
