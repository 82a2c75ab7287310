"""Model evaluation on holdout data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.operators.running import with_running_totals, slice_by_range


@dataclass(frozen=True)
class ScoringResult:
    """Staged predictions and their evaluation metrics on labelled rows. Undefined metrics are None."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive scores above a negative, with ties counting half."""
    score_counts = df.groupBy(score_col).agg(
        expr(f"count_if({label_col}) AS hits"),
        expr(f"count_if(NOT {label_col}) AS misses"),
    )
    cumulative_counts = with_running_totals(
        slice_by_range(score_counts, [], [score_col]), {"misses_so_far": "misses"}
    )
    u_statistic_sql = "sum(double(hits) * (misses_so_far - misses / 2))"
    return cumulative_counts.selectExpr(
        f"try_divide({u_statistic_sql}, double(sum(hits)) * sum(misses))"
    ).first()[0]
