"""An additive regression model: the global mean plus one effect per factor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage
from scrubline.sources.tables import ROW_NUMBER_COL

# Store effects as decimals so that residual sums do not depend on task completion order.
_EFFECT_TYPE = "DECIMAL(15,9)"


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts ``mean`` plus the effect of each of the row's factor levels. Unseen levels contribute zero."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target_sql: str, factors: Mapping[str, int], default: float
    ) -> AdditiveModel:
        """Fit the factors sequentially, each on the residuals of the previous ones.

        Args:
            target_sql: SQL expression for the integer target.
            factors: non-null columns, coarsest first, mapped to their shrinkage: the row count at which a level's
                effect gets half weight. Effects of rare levels shrink towards zero.
            default: fallback mean for empty training data.
        """
        group_stats = stage(
            df.groupBy(*factors).agg(
                expr("count(*) AS n"), expr(f"sum({target_sql}) AS total")
            ),
            "cells",
        )
        model = cls(
            group_stats.selectExpr(
                f"ifnull(sum(total) / sum(n), double({default}))"
            ).first()[0],
            {},
        )
        for factor, shrinkage in factors.items():
            residual_sql = f"total - n * {model._prediction_sql()}"
            effect = expr(
                f"CAST(double(sum({residual_sql})) / (sum(n) + {shrinkage}) AS {_EFFECT_TYPE}) AS {factor}_effect"
            )
            effects = (
                model._with_effects(group_stats, spread_by=list(factors))
                .groupBy(factor)
                .agg(effect)
            )
            model = cls(
                model.mean, {**model.effects, factor: stage(effects, "effects")}
            )
        return model

    def predict(
        self, df: DataFrame, prediction_col: str, lower_bound: float, upper_bound: float
    ) -> DataFrame:
        """Add the prediction as ``prediction_col``, clipped to the given bounds."""
        prediction = f"double(least(greatest({self._prediction_sql()}, {lower_bound}), {upper_bound})) AS {prediction_col}"
        return self._with_effects(df, spread_by=[ROW_NUMBER_COL]).selectExpr(
            *df.columns, prediction
        )

    def _with_effects(self, df: DataFrame, spread_by: list[str]) -> DataFrame:
        joined = df
        for factor, effects in self.effects.items():
            joined = even_join(
                joined, effects, [factor], spread_by=spread_by, census=df
            )
        return joined

    def _prediction_sql(self) -> str:
        terms = [
            f"CAST({self.mean} AS {_EFFECT_TYPE})",
            *(f"ifnull({factor}_effect, 0.0)" for factor in self.effects),
        ]
        return f"CAST({' + '.join(terms)} AS {_EFFECT_TYPE})"
