"""Compare persisted clean tables with the raw data to find changes missing from the audit logs.

The check is independent of the cleaning rules. It reads the persisted job outputs, so it also detects later manual edits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_xor, col, expr, inline, lit, struct, when

from scrubline.functions.numbers import to_double
from scrubline.functions.text import is_blank, quoted
from scrubline.jobs.layout import AUDIT_TABLES
from scrubline.operators.frames import union_all
from scrubline.operators.joins import fits_broadcast
from scrubline.operators.sieve import Bitmap, materialize_block_table
from scrubline.session import map_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import stage_compressed
from scrubline.sources.tables import ALL_TABLES, EMPLOYEES, ROW_NUMBER_COL, SALES, Table

SUMMARY_TABLE = "audit_trail_check"
UNLOGGED_CHANGES_TABLE = "unlogged_changes"

# Maps (table, raw field) to the clean column name where the two names differ.
CLEAN_COLUMNS = {
    (SALES, "region"): "clean_region",
    (EMPLOYEES, "salary_k_vnd"): "salary_vnd",
}

# Checksums are computed over blocks of 1,024 row numbers.
_ROW_BLOCK_EXPR = f"shiftright({ROW_NUMBER_COL}, 10)"


def check_audit_trail(
    inputs: InputFolder,
    clean_outputs: OutputFolder,
    report_outputs: OutputFolder,
    tables: Sequence[Table] = ALL_TABLES,
) -> DataFrame:
    """Compare the tables and logs in ``clean_outputs`` with the raw ``inputs``, and write two reports.

    One lists every unlogged change with its raw and clean values. The other, which is returned, counts the changed,
    logged and unlogged cells per column. Rows dropped during cleaning are not compared.
    """
    report_outputs.protect(inputs)

    def check_table(table: Table) -> DataFrame:
        log_df = AUDIT_TABLES[table].read_log(clean_outputs, table)
        changes_df = stage_compressed(
            changed_cells(
                table, inputs.raw(table), clean_outputs.read_clean(table), log_df
            ),
            "changes",
        )
        report_outputs.write(
            UNLOGGED_CHANGES_TABLE,
            changes_df.filter("NOT logged").drop("logged"),
            table.name,
        )
        column_names_df = inputs.spark.tvf.explode(lit(list(table.fields))).toDF(
            "column_name"
        )
        return changes_df.unionByName(
            column_names_df, allowMissingColumns=True
        ).withColumn("table_name", lit(table.name))

    with inputs.for_one_job():
        summary_df = (
            union_all(map_concurrently(check_table, tables))
            .groupBy("table_name", "column_name")
            .agg(
                expr("count(logged) AS changed_cells"),
                expr("count_if(logged) AS logged_cells"),
                expr("count_if(NOT logged) AS unlogged_cells"),
                expr(
                    f"min({ROW_NUMBER_COL}) FILTER (WHERE NOT logged) AS first_unlogged_row"
                ),
            )
        )
        return report_outputs.write(SUMMARY_TABLE, summary_df)


def changed_cells(
    table: Table, raw_df: DataFrame, clean_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return one row per changed cell, with ``logged`` set if the audit log has an entry for its row and field.

    All three tables are joined on the unique row number, so each is shuffled once and there is no key skew.
    """
    if not fits_broadcast(raw_df):
        raw_df, clean_df = _nullify_unchanged_text(table, raw_df, clean_df)
    raw_values_df = raw_df.select(
        ROW_NUMBER_COL, *(col(field).alias(f"raw_{field}") for field in table.fields)
    )
    logged_fields_df = log_df.groupBy(ROW_NUMBER_COL).agg(
        *(
            expr(f"any(field = {quoted(name)}) AS logged_{name}")
            for name in table.fields
        )
    )
    joined_df = clean_df.join(raw_values_df, ROW_NUMBER_COL).join(
        logged_fields_df, ROW_NUMBER_COL, "left"
    )
    cells_df = joined_df.select(
        ROW_NUMBER_COL,
        inline(array(*(_compare_field(table, field) for field in table.fields))),
    )
    return cells_df.filter("changed").drop("changed")


def _nullify_unchanged_text(
    table: Table, raw_df: DataFrame, clean_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with each text column set to null in the row blocks where its checksums match.

    Ids, names and notes make up most of a row and rarely change, so this removes most of the join's shuffle volume.
    """
    raw_columns = {
        field: field
        for field in table.fields
        if field not in (*table.numbers, *table.dates)
    }
    clean_columns = {
        field: CLEAN_COLUMNS.get((table, field), field) for field in raw_columns
    }
    retained_raw_df = Bitmap(clean_df, col(ROW_NUMBER_COL)).inside(
        raw_df, col(ROW_NUMBER_COL)
    )

    def hash_cells(df: DataFrame, columns: Mapping[str, str], side: int) -> DataFrame:
        hash_exprs = (
            f"xxhash64({ROW_NUMBER_COL}, string({column})) AS {field}"
            for field, column in columns.items()
        )
        return df.selectExpr(
            f"{_ROW_BLOCK_EXPR} AS _block", f"{side} AS _side", *hash_exprs
        )

    hashes_by_block = (
        hash_cells(retained_raw_df, raw_columns, 1)
        .union(hash_cells(clean_df, clean_columns, -1))
        .groupBy("_block")
    )
    checksums_df = hashes_by_block.agg(
        expr("sum(_side) AS _surplus"),
        *(bit_xor(field).alias(field) for field in raw_columns),
    )
    unchanged_exprs = (
        f"_surplus = 0 AND {field} = 0 AS _same_{field}" for field in raw_columns
    )
    blocks_df = materialize_block_table(
        checksums_df.selectExpr("_block", *unchanged_exprs)
    )

    def nullify_unchanged(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        replacements = {
            column: expr(f"IF(_same_{field}, NULL, {column})")
            for field, column in columns.items()
        }
        joined_df = df.withColumn("_block", expr(_ROW_BLOCK_EXPR)).join(
            blocks_df, "_block", "left"
        )
        return joined_df.withColumns(replacements).select(*df.columns)

    return nullify_unchanged(raw_df, raw_columns), nullify_unchanged(
        clean_df, clean_columns
    )


def _compare_field(table: Table, field: str) -> Column:
    """Build a struct comparing a field's raw and clean values.

    Numbers are compared by value, so parsing ``120.0`` as 120 or a blank as null does not count as a change.
    """
    raw_col = col(f"raw_{field}")
    clean_col = col(CLEAN_COLUMNS.get((table, field), field))
    if field in table.numbers:
        is_unchanged = when(clean_col.isNull(), is_blank(raw_col)).otherwise(
            clean_col.cast("double").eqNullSafe(to_double(raw_col))
        )
    else:
        is_unchanged = clean_col.cast("string").eqNullSafe(raw_col)
    struct_fields = {
        "column_name": lit(field),
        "raw_cell": raw_col,
        "clean_value": clean_col.cast("string"),
        "changed": ~is_unchanged,
    }
    is_logged = expr(f"logged_{field} IS TRUE AS logged")
    return struct(
        *(value.alias(name) for name, value in struct_fields.items()), is_logged
    )
