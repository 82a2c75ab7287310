"""Referential integrity checks: each foreign key must reference an existing row in its parent table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit

from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.joins import even_join, fits_broadcast
from scrubline.operators.sieve import Bitmap, prefilter_by_join_key
from scrubline.sources.storage import stage
from scrubline.sources.tables import ROW_NUMBER_COL, ForeignKey, Table, get_foreign_keys


class ParentKeyCache:
    """Distinct IDs of a parent table, materialized once and reused to validate multiple batches."""

    def __init__(self, table: Table, rows: DataFrame) -> None:
        self.ids = stage(rows.select(table.id).distinct(), "ids")


def check_link(
    work: CleaningPlan, link: ForeignKey, parent: DataFrame | ParentKeyCache
) -> CleaningPlan:
    """Flag rows whose key is null or missing from ``parent`` and mark them in ``link.marker``. No rows are dropped."""
    found_col = f"{link.column}_found"
    parent_ids_df = (
        parent.ids
        if isinstance(parent, ParentKeyCache)
        else parent.select(link.parent.id).distinct()
    )
    lookup_df = parent_ids_df.selectExpr(
        f"{link.parent.id} AS {link.column}", f"true AS {found_col}"
    )
    if (
        isinstance(parent, ParentKeyCache)
        or fits_broadcast(work.raw)
        or fits_broadcast(lookup_df)
    ):
        joined_df = even_join(work.rows, lookup_df, [link.column], census=work.raw)
    else:
        joined_df = _left_join_on_keys(work.rows, link.column, lookup_df, found_col)
    return (
        work.with_rows(joined_df)
        .mark(link.marker, f"{found_col} IS NULL AND ({link.required_when or 'true'})")
        .flag(link.flag_type, link.column, link.marker)
    )


def check_links(
    work: CleaningPlan,
    parents: Mapping[Table, DataFrame | ParentKeyCache],
    skip_empty: bool = False,
) -> CleaningPlan:
    """Check every link of the table. ``skip_empty`` passes over parents without rows instead of flagging all."""
    for foreign_key in get_foreign_keys(work.table):
        should_skip = skip_empty and parents[foreign_key.parent].isEmpty()
        work = (
            work.mark(foreign_key.marker, "false")
            if should_skip
            else work.apply(check_link, foreign_key, parents[foreign_key.parent])
        )
    return work


def _left_join_on_keys(
    rows: DataFrame, key: str, ids: DataFrame, found_col: str
) -> DataFrame:
    """Add ``found_col`` as a left join to ``ids`` would, shuffling only keys and row numbers instead of full rows."""
    keys_df = rows.select(ROW_NUMBER_COL, key).filter(isnotnull(key))
    missing_keys_df = stage(
        keys_df.select(key).distinct().join(ids.hint("merge"), key, "left_anti"),
        "missing",
    )
    if fits_broadcast(missing_keys_df):
        marked_df = rows.join(
            broadcast(missing_keys_df.withColumn("_missing", lit(True))), key, "left"
        )
    else:
        candidates_df = stage(
            prefilter_by_join_key(keys_df, missing_keys_df, col(key)), "doubtful"
        )
        orphans_df = even_join(candidates_df, missing_keys_df, [key], "left_semi")
        marked_df = Bitmap(orphans_df, col(ROW_NUMBER_COL)).mark(
            rows, col(ROW_NUMBER_COL), "_missing"
        )
    return marked_df.withColumn(
        found_col, expr(f"IF({key} IS NULL OR _missing, NULL, true)")
    ).drop("_missing")
