"""Unpivot columns from multiple tables into one long-format DataFrame, so a single aggregation can profile them all."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.text import quoted
from scrubline.operators.frames import union_all
from scrubline.sources.tables import ROW_NUMBER_COL, Table

RawTables = Mapping[Table, DataFrame]


class UnpivotedCells:
    """Selected columns of raw tables in long format. Defaults to all string columns.

    Attributes:
        rows: a DataFrame with ``column_id``, ``row_original`` and ``cell``. Columns are identified by number rather
            than name to reduce shuffle size. Each column also gets one placeholder row with a null row number and
            cell, so that columns of empty tables are still reported.
    """

    def __init__(
        self,
        tables: RawTables,
        column_selector: Callable[[Table], Sequence[str]] = attrgetter("fields"),
    ) -> None:
        self._columns = [
            (table, field) for table in tables for field in column_selector(table)
        ]
        spark = next(iter(tables.values())).sparkSession
        placeholders = spark.range(0, len(self._columns), numPartitions=1).selectExpr(
            "int(id) AS column_id",
            f"bigint(NULL) AS {ROW_NUMBER_COL}",
            "string(NULL) AS cell",
        )
        self.rows = self.unpivot(tables).unionByName(placeholders)

    def unpivot(
        self, tables: RawTables, keep: Sequence[str] = (ROW_NUMBER_COL,)
    ) -> DataFrame:
        """Unpivot any rows of the same tables into ``column_id`` and ``cell``, retaining the ``keep`` columns."""

        def unpivot_table(table: Table) -> DataFrame:
            pairs = [
                f"{column_id}, {field}"
                for column_id, (source_table, field) in enumerate(self._columns)
                if source_table == table
            ]
            return tables[table].selectExpr(
                *keep, f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_id, cell)"
            )

        return union_all(map(unpivot_table, dict(self._columns)))

    def per_column(self, *aggregates: str, rows: DataFrame | None = None) -> DataFrame:
        """Compute the SQL ``aggregates`` for each column, over all cells or over ``rows`` derived from them."""
        return (
            (self.rows if rows is None else rows)
            .groupBy("column_id")
            .agg(*map(expr, aggregates))
        )

    def named(self, summary: DataFrame, *columns: str) -> DataFrame:
        """Select ``table_name``, ``column_name`` and the SQL ``columns`` from a DataFrame with a ``column_id``.

        The expressions may also reference ``column_no`` (the column's 1-based position in its table) and
        ``column_count`` (the number of columns in that table).
        """
        metadata_sql = ", ".join(
            f"struct({quoted(table.name)} AS table_name, {quoted(field)} AS column_name, "
            f"{table.fields.index(field) + 1} AS column_no, {len(table.fields)} AS column_count)"
            for table, field in self._columns
        )
        with_metadata = summary.selectExpr(
            "*", f"inline(array(array({metadata_sql})[column_id]))"
        )
        return with_metadata.selectExpr("table_name", "column_name", *columns)
