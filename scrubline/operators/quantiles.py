"""Exact distributed quantiles. Unlike Spark's ``percentile``, these do not collect a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.operators.running import with_running_totals, slice_by_range


def compute_distribution(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return cumulative frequencies of ``column``, with one row per group and distinct ``value``.

    ``cells`` is the value's frequency (0 for null), ``upto`` the inclusive cumulative count, ``upto_total`` the group's
    count and ``mass_total`` the group's sum. Aggregate the result by ``keys`` with :func:`quantile_sql`.
    """
    values = df.selectExpr(*keys, f"{column} AS value")
    value_counts = values.groupBy(*keys, "value").agg(expr("count(value) AS cells"))
    measures = {"upto": "cells", "mass": "coalesce(cells * CAST(value AS DOUBLE), 0)"}
    return with_running_totals(slice_by_range(value_counts, keys, ["value"]), measures)


def quantile_sql(quantile: float) -> str:
    """Return aggregate SQL over :func:`compute_distribution` for the value interpolated at ``quantile * (n - 1)``."""
    lower, upper, weight = interpolation_bounds_sql(quantile)
    return f"({lower} + ({upper} - {lower}) * {weight})"


def interpolation_bounds_sql(quantile: float) -> tuple[str, str, str]:
    """Return SQL for the lower bound, upper bound and interpolation weight used by :func:`quantile_sql`."""
    position = f"({quantile}BD * (upto_total - 1))"
    lower = f"min(value) FILTER (WHERE upto > floor({position}))"
    upper = f"min(value) FILTER (WHERE upto > ceil({position}))"
    return lower, upper, f"max({position} % 1)"
