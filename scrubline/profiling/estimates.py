"""Sketch-based profiles with a fixed shuffle size, regardless of column cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from scrubline.functions.numbers import to_double
from scrubline.functions.text import quoted
from scrubline.operators.frames import union_all
from scrubline.profiling.cells import UnpivotedCells, RawTables
from scrubline.session import map_concurrently
from scrubline.sources.tables import Table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / 10,000.
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_PCT = 1


def estimate_distinct_counts(tables: RawTables) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    cells = UnpivotedCells(tables)
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketch_sql = (
        f"hll_sketch_agg(IF(cell IS NULL, NULL, xxhash64(cell)), {SKETCH_BITS})"
    )
    summary_df = cells.per_column(
        "count(cell) AS filled_cells",
        f"hll_sketch_estimate({sketch_sql}) AS distinct_estimate",
    )
    return cells.named(summary_df, "filled_cells", "distinct_estimate")


def estimate_quartiles(
    tables: RawTables, columns: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Return the count and approximate quartiles of the numeric values in the given columns."""
    cells = UnpivotedCells(tables, lambda table: columns[table])
    summary_df = cells.per_column(
        "count(number) AS number_cells",
        f"approx_percentile(number, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS quartiles",
        rows=cells.rows.withColumn("number", to_double("cell")),
    )
    return cells.named(
        summary_df,
        "number_cells",
        "quartiles[0] AS q25",
        "quartiles[1] AS q50",
        "quartiles[2] AS q75",
    )


def find_heavy_hitters(
    tables: RawTables,
    columns: Mapping[Table, Sequence[str]],
    min_pct: float = HEAVY_HITTER_PCT,
) -> DataFrame:
    """Return the values that account for at least ``min_pct`` percent of a column's non-null values.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The second
    pass counts only those candidates.
    """

    def count_candidates(table_field: tuple[Table, str]) -> DataFrame:
        table, field = table_field
        keys_df = tables[table].selectExpr(f"{field} AS key").filter("key IS NOT NULL")
        # With 200 / min_pct counters, there are at most that many candidates, plus one group for all other values.
        candidates_df = keys_df.freqItems(["key"], min_pct / 200).selectExpr(
            "explode(key_freqItems) AS key_value"
        )
        counts_df = (
            keys_df.join(broadcast(candidates_df), expr("key = key_value"), "left")
            .groupBy("key_value")
            .count()
        )
        return counts_df.selectExpr(
            f"{quoted(table.name)} AS table_name",
            f"{quoted(field)} AS column_name",
            "*",
        )

    counts_df = union_all(
        map_concurrently(
            count_candidates,
            [(table, field) for table in tables for field in columns[table]],
        )
    )
    return counts_df.selectExpr(
        "table_name",
        "column_name",
        "key_value",
        "sum(count) OVER (PARTITION BY table_name, column_name) AS filled_cells",
        "count AS estimated_cells",
    ).filter(
        f"key_value IS NOT NULL AND 100 * estimated_cells >= {min_pct} * filled_cells"
    )
