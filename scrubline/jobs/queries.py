"""Job entry points. Each reads the raw tables in ``source``, writes to ``target`` and returns its main result.

Without a ``target``, outputs go to shared scratch space and last for the lifetime of the application. For other file
formats and locations, call :func:`scrubline.jobs.cleaning.run_cleaning` with custom input and output folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrubline.functions.text import quoted_list
from scrubline.jobs.aliases import run_suggestions
from scrubline.jobs.analysis import run_analysis, run_shop_analysis
from scrubline.jobs.cleaning import run_cleaning
from scrubline.jobs.layout import AUDIT_TABLES, count_outputs
from scrubline.jobs.stages import run_recovery_drill
from scrubline.jobs.trail_check import check_audit_trail
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.dedupe import DUPLICATE_COUNT_COL, first_per_key
from scrubline.plans.catalog import plan_with_foreign_key_checks, plan
from scrubline.session import map_concurrently, run_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import stage
from scrubline.sources.tables import (
    ALL_TABLES,
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    ROW_NUMBER_COL,
    SALES,
    SHOP_TABLES,
    SUPPLIERS,
    SUPPLY_CHAIN_TABLES,
    Table,
)

ORDER_FILES = "order_exports"
ORDER_FILE_TYPES = {"file_id": "bigint", "file_name": "string", "csv_text": "string"}


def sales_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean and validate raw store sales, add derived columns, and write an audit log."""
    return _run_table_cleaning(InputFolder(spark, source), target, SALES, strict)


def hr_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean employee records without dropping any employee, and write an audit log and flags."""
    return _run_table_cleaning(InputFolder(spark, source), target, EMPLOYEES, strict)


def customers_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Standardise customer names, contact details, tiers and dates, and write an audit log and flags."""
    return _run_table_cleaning(InputFolder(spark, source), target, CUSTOMERS, strict)


def products_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean product status, stock and weight, flag suspect prices, and write an audit log."""
    return _run_table_cleaning(InputFolder(spark, source), target, PRODUCTS, strict)


def orders_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate shop order foreign keys, correct totals, parse addresses, and write an audit log and flags."""
    return _run_table_cleaning(InputFolder(spark, source), target, ORDERS, strict)


def suppliers_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Standardise suppliers, flag suspected duplicates, and write an audit log."""
    return _run_table_cleaning(InputFolder(spark, source), target, SUPPLIERS, strict)


def inventory_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean stock figures, validate limits and suppliers, mark items to reorder, and write an audit log and flags."""
    return _run_table_cleaning(InputFolder(spark, source), target, INVENTORY, strict)


def purchase_orders_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate purchase order foreign keys and dates, correct totals, and write an audit log and flags."""
    return _run_table_cleaning(InputFolder(spark, source), target, PURCHASES, strict)


def movements_clean(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean stock movements, flag negative balances, reconcile the inventory, and write an audit log."""
    return _run_table_cleaning(InputFolder(spark, source), target, MOVEMENTS, strict)


def ecommerce_run(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean customers, products and orders in dependency order, and return output row counts per table."""
    return _run_group_cleaning(InputFolder(spark, source), target, SHOP_TABLES, strict)


def supply_chain_run(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean the four supply chain tables, reconcile the inventory, and return output row counts per table."""
    return _run_group_cleaning(
        InputFolder(spark, source), target, SUPPLY_CHAIN_TABLES, strict
    )


def supply_chain_resume(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Simulate a failure in stage 3 of the supply chain job, resume it, and report which stages were reused."""
    inputs = InputFolder(spark, source)
    outputs = OutputFolder.beside(inputs, target)
    rerun_tables = run_recovery_drill(inputs, outputs, stop_in=PURCHASES)
    return count_outputs(outputs, SUPPLY_CHAIN_TABLES).selectExpr(
        f"int(array_position(array({quoted_list(table.name for table in SUPPLY_CHAIN_TABLES)}), table_name)) AS stage",
        "table_name",
        f"NOT array_contains(array({quoted_list(table.name for table in rerun_tables)}), table_name) AS reused",
        "clean_rows",
        "log_entries",
        "flag_entries",
    )


def supply_chain_analysis_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the four clean supply chain tables and all their reports, and return the KPIs."""
    inputs = InputFolder(spark, source)
    outputs = OutputFolder.beside(inputs, target)
    with inputs.for_one_job():
        staging = OutputFolder.beside(inputs)
        map_concurrently(
            lambda table: staging.write(table.clean_name, plan(inputs, table).clean()),
            SUPPLY_CHAIN_TABLES,
        )
        return run_analysis(InputFolder(spark, staging.root.uri), outputs)


def shop_analysis_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the clean shop tables and their flags, then report revenue and buyers by month, category and tier."""
    inputs = InputFolder(spark, source)
    outputs = OutputFolder.beside(inputs, target)
    with inputs.for_one_job():
        staging = OutputFolder.beside(inputs)

        def write_table_and_flags(table: Table) -> None:
            staged_plan = plan_with_foreign_key_checks(inputs, table).staged()
            staging.write(table.clean_name, staged_plan.clean())
            AUDIT_TABLES[table].write_flags(staging, staged_plan)

        map_concurrently(write_table_and_flags, SHOP_TABLES)
        return run_shop_analysis(InputFolder(spark, staging.root.uri), outputs)


def value_aliases_suggest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List spellings missing from the alias dictionaries, and write suggested entries for manual review."""
    inputs = InputFolder(spark, source)
    return run_suggestions(inputs, OutputFolder.beside(inputs, target))


def audit_trail_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all clean tables and audit logs, then count unlogged cell changes per column."""
    inputs = InputFolder(spark, source)
    report_outputs = OutputFolder.beside(inputs, target)
    with inputs.for_one_job():
        staging = OutputFolder.beside(inputs)

        def write_table_and_log(table: Table) -> None:
            staged_plan = plan(inputs, table).staged()
            staging.write(table.clean_name, staged_plan.clean())
            AUDIT_TABLES[table].write_log(staging, staged_plan)

        map_concurrently(write_table_and_log, ALL_TABLES)
        return check_audit_trail(inputs, staging, report_outputs)


def clean_csv_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: Table = PURCHASES,
) -> DataFrame:
    """Export a clean table as UTF-8 CSV for analysts, and return the export read back with its schema."""
    inputs = InputFolder(spark, source)
    outputs = OutputFolder.beside(inputs, target, "csv")
    with inputs.for_one_job():
        return outputs.write(table.clean_name, plan(inputs, table).clean())


def dedupe_by_id(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: Table = MOVEMENTS,
) -> DataFrame:
    """Deduplicate a raw table by id, keeping the first row, and count and log the rows dropped for each id."""
    inputs = InputFolder(spark, source)
    outputs = OutputFolder.beside(inputs, target)
    with inputs.for_one_job():
        first_rows_df = first_per_key(
            inputs.raw(table), table.id, [ROW_NUMBER_COL, *table.fields[1:]]
        )
        with_counts_df = first_rows_df.selectExpr(
            ROW_NUMBER_COL, *table.fields, f"{DUPLICATE_COUNT_COL} - 1 AS dropped_rows"
        )
        deduped_df = outputs.write(f"{table.name}_by_id", with_counts_df)
        outputs.write(
            f"{table.name}_by_id_log",
            CleaningPlan.of(table, inputs.raw(table), deduped_df).audit_log(),
        )
    return deduped_df


def _run_table_cleaning(
    inputs: InputFolder, target: str | None, table: Table, strict: bool
) -> DataFrame:
    outputs = OutputFolder.beside(inputs, target)
    run_cleaning(inputs, outputs, [table], strict)
    return outputs.read_clean(table)


def _run_group_cleaning(
    inputs: InputFolder, target: str | None, tables: Sequence[Table], strict: bool
) -> DataFrame:
    outputs = OutputFolder.beside(inputs, target)
    run_cleaning(inputs, outputs, tables, strict)
    return count_outputs(outputs, tables)
