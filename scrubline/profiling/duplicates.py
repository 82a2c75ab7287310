"""Detect duplicate rows and duplicate ids in raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.text import quoted
from scrubline.operators.frames import union_all
from scrubline.operators.joins import even_join
from scrubline.operators.sieve import find_duplicate_candidates
from scrubline.profiling.cells import UnpivotedCells, RawTables
from scrubline.session import map_concurrently
from scrubline.sources.tables import ROW_NUMBER_COL, Table


def count_duplicates(tables: RawTables) -> DataFrame:
    """Count total rows, exact duplicates, duplicates by id and distinct duplicated ids for each table."""

    def count_for_table(table: Table) -> DataFrame:
        versions_df = tables[table].groupBy(*table.fields).count()
        id_counts_df = versions_df.groupBy(table.id).agg(
            expr("sum(count) AS id_rows"), expr("count(*) AS versions")
        )
        return id_counts_df.selectExpr(
            f"{quoted(table.name)} AS table_name",
            "ifnull(sum(id_rows), 0) AS total_rows",
            "ifnull(sum(id_rows - versions), 0) AS repeated_rows",
            "ifnull(sum(id_rows - 1), 0) AS repeated_id_rows",
            "count_if(id_rows > 1) AS repeated_ids",
        )

    return union_all(map_concurrently(count_for_table, tables))


def find_conflicting_ids(tables: RawTables) -> DataFrame:
    """Return each id and field with conflicting values, along with the values from the id's first and last rows.

    Duplicate ids are rare, so candidates are found using the id column alone. Their rows are deduplicated, and only
    the rows of ids with multiple versions are unpivoted.
    """

    def find_conflicting_rows(table: Table) -> DataFrame:
        keyed_df = (
            tables[table]
            .withColumnRenamed(table.id, "row_id")
            .filter("row_id IS NOT NULL")
        )
        candidates_df = find_duplicate_candidates(keyed_df, ["row_id"])
        versions_df = candidates_df.groupBy("row_id", *table.fields[1:]).agg(
            expr(f"min({ROW_NUMBER_COL}) AS first_row"),
            expr(f"max({ROW_NUMBER_COL}) AS last_row"),
        )
        ids_df = (
            versions_df.groupBy("row_id").count().filter("count > 1").select("row_id")
        )
        return even_join(
            versions_df,
            ids_df,
            ["row_id"],
            "left_semi",
            spread_by=["first_row"],
            census=candidates_df,
        )

    cells = UnpivotedCells(tables, lambda table: table.fields[1:])
    conflicts_by_table = dict(
        zip(tables, map_concurrently(find_conflicting_rows, tables))
    )
    by_value = cells.unpivot(
        conflicts_by_table, keep=["row_id", "first_row", "last_row"]
    ).groupBy("column_id", "row_id", "cell")
    row_ranges_df = by_value.agg(
        expr("min(first_row) AS first_row"), expr("max(last_row) AS last_row")
    )
    field_stats_df = row_ranges_df.groupBy("column_id", "row_id").agg(
        expr("count(*) AS distinct_values"),
        expr("min_by(cell, first_row) AS first_cell"),
        expr("max_by(cell, last_row) AS last_cell"),
    )
    detail_cols = ["distinct_values", "first_cell", "last_cell"]
    conflicts_df = cells.named(
        field_stats_df.filter("distinct_values > 1"), "row_id", *detail_cols
    )
    return conflicts_df.selectExpr(
        "table_name", "row_id", "column_name AS field", *detail_cols
    )
