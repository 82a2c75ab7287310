"""Job that cleans, validates and publishes any set of tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row

from scrubline.jobs.diagnosis import diagnose
from scrubline.jobs.layout import AUDIT_TABLES
from scrubline.ledger.balances import BOOKING_COLUMNS, Ledger
from scrubline.ledger.reconciliation import SUMMARY_NAME, reconcile
from scrubline.matching.suppliers import SupplierMatcher
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.expectations import enforce
from scrubline.plans.catalog import plan_with_foreign_key_checks, plan, validate
from scrubline.session import concurrently, map_concurrently, run_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.tables import (
    ALL_TABLES,
    INVENTORY,
    MOVEMENTS,
    SUPPLIERS,
    Table,
    get_foreign_keys,
)

logger = logging.getLogger(__name__)

CleanTables = Mapping[Table, DataFrame]

# Tables with cross-row checks, mapped to the clean columns those checks require.
CROSS_ROW_CHECK_COLUMNS = {SUPPLIERS: ("supplier_name",), MOVEMENTS: BOOKING_COLUMNS}


@dataclass(frozen=True)
class CrossRowResult:
    """A cleaning plan with its cross-row check findings, plus any additional tables the checks produce."""

    work: CleaningPlan
    by_products: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class ValidatedTable:
    """A table that is ready to publish, with its raw data profile and post-cleaning validation results."""

    examined: CrossRowResult
    diagnosis: Mapping[str, object]
    validation: list[Row]


def run_cleaning(
    inputs: InputFolder,
    outputs: OutputFolder,
    tables: Iterable[Table],
    strict: bool = False,
) -> None:
    """Clean ``tables`` and overwrite each table's clean rows, audit log, flags and report.

    Parent tables are cleaned first so child tables can be checked against them. In ``strict`` mode, a failed
    expectation on any table raises ``ExpectationError`` before anything is written.
    """
    tables = sorted(tables, key=ALL_TABLES.index)
    outputs.protect(inputs)
    inputs.require(
        table.name
        for table in [*tables, *(fk.parent for fk in get_foreign_keys(*tables))]
    )

    with inputs.for_one_job():
        validated_tables = _validate_in_dependency_order(inputs, tables)
        if strict:
            enforce(result for table in validated_tables for result in table.validation)
        map_concurrently(lambda table: publish(outputs, table), validated_tables)


def run_cross_row_checks(
    inputs: InputFolder,
    cleaning_plan: CleaningPlan,
    inventory_df: DataFrame | None = None,
) -> CrossRowResult:
    """Check a staged cleaning plan for duplicate suppliers or negative stock balances.

    Movement checks need the clean inventory, which is computed from ``inputs`` if ``inventory_df`` is omitted.
    """
    if cleaning_plan.table == SUPPLIERS:
        return CrossRowResult(
            cleaning_plan.with_findings(SupplierMatcher(cleaning_plan.rows).flags())
        )
    if cleaning_plan.table == MOVEMENTS:
        ledger = Ledger(
            cleaning_plan.rows,
            plan(inputs, INVENTORY).clean() if inventory_df is None else inventory_df,
        )
        return CrossRowResult(
            cleaning_plan.with_findings(ledger.flags()),
            {SUMMARY_NAME: reconcile(ledger).orderBy("item_id")},
        )
    return CrossRowResult(cleaning_plan)


def clean_with_all_flags(inputs: InputFolder, table: Table) -> CleaningPlan:
    """Return a table's cleaning plan with all its flags, for callers that do not need the clean table."""
    cleaning_plan = plan_with_foreign_key_checks(inputs, table)
    return (
        run_cross_row_checks(
            inputs, cleaning_plan.staged(CROSS_ROW_CHECK_COLUMNS[table])
        ).work
        if table in CROSS_ROW_CHECK_COLUMNS
        else cleaning_plan
    )


def profile_and_validate(
    inputs: InputFolder, cleaning_plan: CleaningPlan, clean_tables: CleanTables
) -> ValidatedTable:
    """Profile a staged plan's raw table, run cross-row checks and validation on its clean rows, and log the results."""
    table = cleaning_plan.table
    cross_row_result, profile, validation_results = run_concurrently(
        [
            lambda: run_cross_row_checks(
                inputs, cleaning_plan, clean_tables.get(INVENTORY)
            ),
            lambda: diagnose(cleaning_plan),
            lambda: validate(
                inputs, table, cleaning_plan.clean(), stored=True
            ).collect(),  # One row per check.
        ]
    )
    logger.info("%s before cleaning: %s", table.name, profile)
    for result in validation_results:
        level = logging.INFO if result.passed else logging.WARNING
        check_label = f"{table.name}.{result.column_name} {result.check_name}"
        logger.log(
            level,
            "%s: %d of %d rows fail",
            check_label,
            result.failed_rows,
            result.checked_rows,
        )
    return ValidatedTable(cross_row_result, profile, validation_results)


def publish(outputs: OutputFolder, validated_table: ValidatedTable) -> None:
    """Write a table's outputs, then write its report once they have all completed."""
    table = validated_table.examined.work.table
    code_counts = write_tables(outputs, validated_table.examined)
    logger.info("%s written: %s", table.name, code_counts)
    validation_results = [result.asDict() for result in validated_table.validation]
    outputs.write_report(
        table.name,
        {
            "before_cleaning": validated_table.diagnosis,
            "validation": validation_results,
            **code_counts,
        },
    )


def write_tables(
    outputs: OutputFolder, cross_row_result: CrossRowResult
) -> dict[str, dict[str, int]]:
    """Write the clean rows, audit log, flags and additional tables. Return stored log entry and flag counts by code."""
    cleaning_plan = cross_row_result.work
    audit_tables = AUDIT_TABLES[cleaning_plan.table]
    output_tables = {
        cleaning_plan.table.clean_name: cleaning_plan.clean(),
        **cross_row_result.by_products,
    }
    log_counts, flag_counts, *_ = run_concurrently(
        [
            lambda: _count_by_code(
                audit_tables.write_log(outputs, cleaning_plan), "action"
            ),
            lambda: (
                _count_by_code(
                    audit_tables.write_flags(outputs, cleaning_plan), "flag_type"
                )
                if audit_tables.flag_name
                else {}
            ),
            *(partial(outputs.write, name, df) for name, df in output_tables.items()),
        ]
    )
    return {"log_entries": log_counts, "flags": flag_counts}


def _count_by_code(df: DataFrame, code_column: str) -> dict[str, int]:
    return dict(
        sorted(df.groupBy(code_column).count().collect())
    )  # Safe to collect: one row per declared code.


def _validate_in_dependency_order(
    inputs: InputFolder, tables: list[Table]
) -> list[ValidatedTable]:
    """Clean and validate ``tables`` concurrently.

    Parents must be listed before their children. Each table waits only for its own parents' clean rows.
    """
    plan_futures: dict[Table, Future[CleaningPlan]] = {}

    def get_clean_parents(table: Table) -> CleanTables:
        parents = {fk.parent for fk in get_foreign_keys(table)}.intersection(tables)
        return {parent: plan_futures[parent].result().clean() for parent in parents}

    def clean_and_stage(table: Table) -> CleaningPlan:
        return plan_with_foreign_key_checks(
            inputs, table, get_clean_parents(table)
        ).staged()

    with concurrently() as submit:
        for table in tables:
            plan_futures[table] = submit(clean_and_stage, table)
        return map_concurrently(
            lambda table: profile_and_validate(
                inputs, plan_futures[table].result(), get_clean_parents(table)
            ),
            tables,
        )
