"""DataFrame helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, row_number

from scrubline.sources.storage import stage


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that a subsequent filter does not re-evaluate it.

    Predicate pushdown would inline the expression for each reference in the filter, then compute it again for the
    output. A filter cannot be pushed below a generator, so the column is exploded from a one-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in a total order, numbered from 1 in a leading ``place`` column.

    Each task keeps only its local top rows, so the ranking window processes at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def fill_pivot_grid(
    cells: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    num_buckets: int = 32,
) -> DataFrame:
    """Complete a long-format pivot table by adding a zero for each missing combination of the two axes.

    Neither axis is collected or broadcast. The values of ``pivot_col`` are hashed into buckets, and the grid is
    built with an equi-join on the bucket.
    """
    cells = stage(cells, "grid")
    index_values = (
        cells.select(index_col)
        .distinct()
        .withColumn("band", F.expr(f"explode(sequence(0L, {num_buckets - 1}))"))
    )
    pivot_values = (
        cells.select(pivot_col)
        .distinct()
        .withColumn("band", F.expr(f"pmod(xxhash64({pivot_col}), {num_buckets})"))
    )
    grid = index_values.join(pivot_values, "band").join(
        cells.withColumn("filled", lit(True)), [index_col, pivot_col], "left"
    )
    return grid.selectExpr(
        index_col, pivot_col, f"IF(filled, {value_col}, 0) AS {value_col}"
    )
