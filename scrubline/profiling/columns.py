"""Exact column profiles of raw tables. All rows are counted, including duplicates."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, when

from scrubline.functions.numbers import rounded_ratio_sql, to_double
from scrubline.functions.text import is_blank, lookup_key, quoted, quoted_list
from scrubline.operators.quantiles import compute_distribution, quantile_sql
from scrubline.operators.running import with_rank
from scrubline.profiling.cells import UnpivotedCells, RawTables
from scrubline.session import map_concurrently
from scrubline.sources.tables import ROW_NUMBER_COL, Table

SAMPLE_CELLS = 3

# Date formats reported by name; each letter represents one digit.
DATE_FORMATS = ("DD/MM/YYYY", "YYYY-MM-DD", "DD-MM-YYYY", "DD/MM/YY")


def summarize_columns(tables: RawTables) -> DataFrame:
    """Return the table dimensions, narrowest inferred type and first few values for each column."""
    cells = UnpivotedCells(tables)
    parsed_df = cells.rows.withColumns(
        {"blank": is_blank("cell"), "number": to_double("cell")}
    )
    type_index_sql = "max(CASE WHEN blank THEN 0 WHEN number % 1 = 0 THEN 1 WHEN number IS NOT NULL THEN 2 ELSE 3 END)"
    types_df = cells.per_column(
        f"count({ROW_NUMBER_COL}) AS row_count",
        f"array('empty', 'integer', 'decimal', 'text')[{type_index_sql}] AS inferred_type",
        rows=parsed_df,
    )
    head_dfs = map_concurrently(_get_first_rows, tables.values())
    positions = range(1, SAMPLE_CELLS + 1)
    samples_df = cells.per_column(
        *(f"max(cell) FILTER (WHERE place = {pos}) AS cell_{pos}" for pos in positions),
        rows=cells.unpivot(dict(zip(tables, head_dfs)), keep=["place"]),
    )
    output_cols = [
        "column_no",
        "column_count",
        "row_count",
        "inferred_type",
        *(f"cell_{pos}" for pos in positions),
    ]
    return cells.named(types_df.join(samples_df, "column_id", "left"), *output_cols)


def count_missing_cells(tables: RawTables) -> DataFrame:
    """Count null and blank values per column, omitting columns that have none."""
    cells = UnpivotedCells(tables)
    counts_df = cells.per_column(
        f"count({ROW_NUMBER_COL}) AS row_count",
        f"count({ROW_NUMBER_COL}) - count(cell) AS null_cells",
        "count(cell) FILTER (WHERE blank) AS blank_cells",
        rows=cells.rows.withColumn("blank", is_blank("cell")),
    )
    null_pct_sql = rounded_ratio_sql("100 * null_cells", "row_count", 2)
    incomplete_df = counts_df.filter("null_cells + blank_cells > 0")
    return cells.named(
        incomplete_df, "null_cells", "blank_cells", f"{null_pct_sql} AS null_pct"
    )


def compute_numeric_statistics(tables: RawTables) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    cells = UnpivotedCells(tables, lambda table: table.numbers)
    distribution_df = compute_distribution(
        cells.rows.withColumn("number", to_double("cell")), ["column_id"], "number"
    )
    sum_of_squares_sql = (
        "sum(cells * pow(value - try_divide(mass_total, upto_total), 2))"
    )
    statistics = {
        "number_cells": "sum(cells)",
        "mean": "try_divide(sum(cells * value), sum(cells))",
        "std": f"sqrt(try_divide({sum_of_squares_sql}, sum(cells) - 1))",
        "minimum": "min(value)",
        "q25": quantile_sql(0.25),
        "q50": quantile_sql(0.5),
        "q75": quantile_sql(0.75),
        "maximum": "max(value)",
    }
    summary_df = cells.per_column(
        *(f"{sql} AS {name}" for name, sql in statistics.items()), rows=distribution_df
    )
    return cells.named(summary_df, *statistics)


def compute_text_statistics(tables: RawTables) -> DataFrame:
    """Compute the non-null count, exact distinct count and mode of each column, breaking ties by first occurrence."""
    cells = UnpivotedCells(tables)
    summary_df = cells.per_column(
        "sum(filled) AS filled_cells",
        "count(cell) AS distinct_values",
        "max_by(cell, struct(filled, -first_row)) AS top_value",
        "max(filled) AS top_count",
        rows=_count_values(cells),
    )
    return cells.named(
        summary_df, "filled_cells", "distinct_values", "top_value", "top_count"
    )


def count_date_formats(tables: RawTables) -> DataFrame:
    """Count values per format in each date column, with the first occurrence as an example."""
    cells = UnpivotedCells(tables, lambda table: table.dates)
    patterns = {
        fmt: r"\A" + re.sub("[DMY]", "[0-9]", fmt) + r"\z" for fmt in DATE_FORMATS
    }
    when_clauses = " ".join(
        f"WHEN cell RLIKE {quoted(pattern)} THEN '{fmt}'"
        for fmt, pattern in patterns.items()
    )
    format_col = expr(
        f"CASE WHEN ifnull(cell, '') = '' THEN 'missing' {when_clauses} ELSE 'other' END AS shape"
    )
    # Dates have low cardinality, so match the patterns against distinct values only.
    by_format = (
        _count_values(cells).filter("cells > 0").groupBy("column_id", format_col)
    )
    summary_df = by_format.agg(
        expr("sum(cells) AS cells"), expr("min_by(cell, first_row) AS example")
    )
    return cells.named(summary_df, "shape", "cells", "example")


def find_unparseable_values(tables: RawTables) -> DataFrame:
    """Return each distinct non-blank numeric or date value that fails to parse, with its count and first row.

    Several jobs silently coerce these values to null or 0, so use this report to see what is lost.
    """
    cells = UnpivotedCells(tables, lambda table: table.numbers + table.dates)
    value_counts_df = cells.named(_count_values(cells), "cell", "cells", "first_row")
    is_valid = when(is_blank("cell"), True)
    for table in (table for table in tables if table.dates):
        is_date = expr(
            f"table_name = {quoted(table.name)} AND column_name IN ({quoted_list(table.dates)})"
        )
        is_valid = is_valid.when(is_date, isnotnull(table.date_layouts.parse("cell")))
    return value_counts_df.filter(~is_valid.otherwise(isnotnull(to_double("cell"))))


def spellings(
    tables: RawTables, columns: Mapping[Table, Sequence[str]], aliases_df: DataFrame
) -> DataFrame:
    """Rank the spellings in the given columns by descending frequency, adding the canonical value if one exists."""
    cells = UnpivotedCells(tables, lambda table: columns[table])
    ranked_df = with_rank(
        _count_values(cells).filter("cells > 0"),
        ["column_id"],
        [desc("cells"), "first_row"],
        "place",
    )
    counts_df = cells.named(ranked_df, "place", "cell AS spelling", "cells").withColumn(
        "key", lookup_key("spelling")
    )
    lookup_df = (
        aliases_df.groupBy("field_name", "spelling")
        .agg(F.min("canonical"))
        .toDF("column_name", "key", "canonical")
    )
    return counts_df.join(lookup_df, ["column_name", "key"], "left").selectExpr(
        "table_name", "column_name", "place", "spelling", "cells", "canonical"
    )


def _get_first_rows(rows: DataFrame) -> DataFrame:
    """Return the first rows with their ``place``. Filtering by row number skips most blocks of the other columns."""
    row_numbers = (
        ", ".join(
            f"{row[ROW_NUMBER_COL]}L"
            for row in rows.select(ROW_NUMBER_COL)
            .orderBy(ROW_NUMBER_COL)
            .take(SAMPLE_CELLS)
        )
        or "0L"
    )
    return rows.filter(f"{ROW_NUMBER_COL} IN ({row_numbers})").selectExpr(
        "*", f"array_position(array({row_numbers}), {ROW_NUMBER_COL}) AS place"
    )


def _count_values(cells: UnpivotedCells) -> DataFrame:
    """Return the row count, non-null count and first row number for each distinct value of each column."""
    return cells.rows.groupBy("column_id", "cell").agg(
        expr(f"count({ROW_NUMBER_COL}) AS cells"),
        expr("count(cell) AS filled"),
        expr(f"min({ROW_NUMBER_COL}) AS first_row"),
    )
