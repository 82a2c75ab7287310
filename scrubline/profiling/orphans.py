"""Referential integrity checks on raw tables. Child rows are aggregated by key before joining to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, upper

from scrubline.functions.text import is_blank, quoted, trim
from scrubline.operators.frames import union_all
from scrubline.profiling.cells import RawTables
from scrubline.session import map_concurrently
from scrubline.sources.tables import ROW_NUMBER_COL, ForeignKey


def count_orphans(tables: RawTables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count checked and orphan (null or unmatched) rows per foreign key. Optional keys skip null and empty values."""

    def count_for_foreign_key(fk: ForeignKey) -> DataFrame:
        child_keys_df = _count_child_keys(tables, fk).filter(
            "key <> ''" if fk.required_when else "true"
        )
        joined_df = child_keys_df.join(
            _select_parent_ids(tables, fk).distinct(), expr("key = id"), "left"
        )
        return joined_df.selectExpr(
            "ifnull(sum(child_rows), 0) AS checked_rows",
            "ifnull(sum(child_rows) FILTER (WHERE id IS NULL), 0) AS orphan_rows",
        )

    return _union_link_reports(tables, foreign_keys, count_for_foreign_key)


def find_missing_keys(
    tables: RawTables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return keys missing from the parent table, with row counts and any id that differs only in case or padding."""

    def find_for_foreign_key(fk: ForeignKey) -> DataFrame:
        parent_ids_df = _select_parent_ids(tables, fk)
        child_keys_df = _count_child_keys(tables, fk).filter(~is_blank("key"))
        missing_df = child_keys_df.join(
            parent_ids_df.distinct(), expr("key = id"), "left_anti"
        )
        normalized_ids_df = parent_ids_df.groupBy(upper(trim("id")).alias("loose")).agg(
            F.min("id").alias("near_id")
        )
        return missing_df.join(
            normalized_ids_df, upper(trim("key")) == col("loose"), "left"
        ).selectExpr("key AS missing_key", "child_rows", "first_row", "near_id")

    return _union_link_reports(tables, foreign_keys, find_for_foreign_key)


def _count_child_keys(tables: RawTables, fk: ForeignKey) -> DataFrame:
    by_key = tables[fk.child].groupBy(expr(f"{fk.column} AS key"))
    return by_key.agg(
        expr("count(*) AS child_rows"), expr(f"min({ROW_NUMBER_COL}) AS first_row")
    )


def _select_parent_ids(tables: RawTables, fk: ForeignKey) -> DataFrame:
    return tables[fk.parent].selectExpr(f"{fk.parent.id} AS id")


def _union_link_reports(
    tables: RawTables,
    foreign_keys: Sequence[ForeignKey],
    build_report: Callable[[ForeignKey], DataFrame],
) -> DataFrame:
    def build_labeled_report(fk: ForeignKey) -> DataFrame:
        label_exprs = (
            f"{quoted(fk.child.name)} AS child_table",
            f"{quoted(fk.column)} AS child_column",
        )
        return build_report(fk).selectExpr(*label_exprs, "*")

    return union_all(map_concurrently(build_labeled_report, foreign_keys))
