"""A naive Bayes classifier for categorical features of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.text import quoted, quoted_list
from scrubline.operators.joins import even_join
from scrubline.session import map_concurrently
from scrubline.sources.storage import stage

# Smoothing pseudocount added to each feature level, split across classes in proportion to their priors.
SMOOTHING_ROWS = 4


@dataclass(frozen=True)
class NaiveBayes:
    """Class priors and per-feature lift tables, which hold each level's multipliers for those priors."""

    priors: Mapping[str, float]
    lifts: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> NaiveBayes:
        """Fit the model from class counts per feature level. Expects a staged ``df`` with non-null ``features``."""
        count_exprs = [f"count_if({label_col} = {quoted(label)})" for label in classes]
        class_counts = df.selectExpr(*count_exprs).first()
        priors = {
            label: (count + 1) / (sum(class_counts) + len(classes))
            for label, count in zip(classes, class_counts)
        }
        lifts_sql = ", ".join(
            f"({count_expr} / {prior}D + {SMOOTHING_ROWS}) / (count(*) + {SMOOTHING_ROWS})"
            for count_expr, prior in zip(count_exprs, priors.values())
        )

        def compute_lifts(feature: str) -> DataFrame:
            return stage(
                df.groupBy(feature).agg(expr(f"array({lifts_sql}) AS {feature}_lift")),
                "lifts",
            )

        return cls(
            priors, dict(zip(features, map_concurrently(compute_lifts, features)))
        )

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the most probable class as ``prediction_col`` and its probability as ``confidence``."""
        joined = df
        for feature, lifts in self.lifts.items():
            joined = even_join(joined, lifts, [feature], census=df)
        odds_sql = ", ".join(
            " * ".join(
                [
                    f"{prior}D",
                    *(f"ifnull({feature}_lift[{i}], 1)" for feature in self.lifts),
                ]
            )
            for i, prior in enumerate(self.priors.values())
        )
        return joined.withColumn("odds", expr(f"array({odds_sql})")).selectExpr(
            *df.columns,
            f"elt(int(array_position(odds, array_max(odds))), {quoted_list(self.priors)}) AS {prediction_col}",
            f"array_max(odds) / ({' + '.join(f'odds[{i}]' for i in range(len(self.priors)))}) AS confidence",
        )
