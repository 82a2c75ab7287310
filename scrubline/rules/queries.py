"""Queries that preview a single rule on all applicable raw values, including duplicates, before running a full job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scrubline.functions.names import match_form
from scrubline.functions.text import is_blank, quoted
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.frames import union_all
from scrubline.rules import contacts, dates, numbers, text
from scrubline.rules.declared import (
    ORDER_BOOK_RULES,
    ORDER_BOOK_TABLES,
    Rule,
    check_rules,
)
from scrubline.session import map_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import (
    ALL_TABLES,
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PURCHASES,
    ROW_NUMBER_COL,
    SALES,
    SUPPLIERS,
    Table,
)

CATEGORY_FIELDS = {
    SALES: ("region",),
    EMPLOYEES: ("gender", "education"),
    CUSTOMERS: ("membership_tier",),
}
NAME_FIELDS = {SALES: "salesperson", EMPLOYEES: "full_name", CUSTOMERS: "full_name"}


def dates_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Parse all date fields, with an action that distinguishes reformatted values from those parsed month-first."""

    def build_preview(plan: CleaningPlan) -> DataFrame:
        plan = plan.apply(dates.read_all)
        for field in plan.table.dates:
            plan = plan.apply(dates.log_reading, field)
        return _unpivot_fields(
            plan, plan.table.dates, "{field} AS clean_date, {field}_action AS action"
        )

    return _union_previews(
        InputFolder(spark, source),
        [table for table in ALL_TABLES if table.dates],
        build_preview,
    )


def numbers_coerce(spark: SparkSession, source: str) -> DataFrame:
    """Parse all numeric supply chain fields, with an outcome that distinguishes missing values from invalid ones."""
    outcome_sql = "CASE WHEN {field}_read IS NOT NULL THEN 'ok' WHEN {field}_blank THEN 'missing' ELSE 'bad' END"

    def build_preview(plan: CleaningPlan) -> DataFrame:
        fields = plan.table.numbers
        plan = plan.apply(numbers.read, *fields).set(
            {f"{field}_blank": is_blank(field) for field in fields}
        )
        return _unpivot_fields(
            plan, fields, f"{{field}}_read AS clean_number, {outcome_sql} AS outcome"
        )

    return _union_previews(
        InputFolder(spark, source), [INVENTORY, PURCHASES, MOVEMENTS], build_preview
    )


def categories_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Map region, gender, education and tier to canonical values and report whether an alias matched."""
    inputs = InputFolder(spark, source)
    outcome_sql = "CASE WHEN {field}_blank THEN 'filled' WHEN {field}_alias IS NULL THEN 'unmapped' ELSE 'mapped' END"
    select_template = f"{{field}} AS clean_value, {outcome_sql} AS outcome, {{field}} IS DISTINCT FROM raw_{{field}} AS changed"

    def build_preview(plan: CleaningPlan) -> DataFrame:
        for field in CATEGORY_FIELDS[plan.table]:
            plan = plan.set({f"{field}_blank": is_blank(field)})
            plan = plan.apply(
                text.category, field, inputs.aliases, "CATEGORY_NORMALIZED"
            )
        return _unpivot_fields(plan, CATEGORY_FIELDS[plan.table], select_template)

    return _union_previews(inputs, CATEGORY_FIELDS, build_preview)


def person_names_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Convert person names to title case and restore accents for known salespeople."""
    inputs = InputFolder(spark, source)

    def build_preview(plan: CleaningPlan) -> DataFrame:
        field = NAME_FIELDS[plan.table]
        plan = plan.apply(
            text.person_name, field, inputs.aliases if plan.table == SALES else None
        )
        return _select_per_row(
            plan,
            f"{field} AS clean_name",
            f"{field} IS DISTINCT FROM raw_{field} AS changed",
        )

    return _union_previews(inputs, NAME_FIELDS, build_preview)


def company_names_standardize(spark: SparkSession, source: str) -> DataFrame:
    """Return each supplier's display name and the normalized form used for matching."""
    plan = _init_cleaning_all_rows(InputFolder(spark, source), SUPPLIERS).apply(
        text.company_name, "supplier_name"
    )
    return plan.set(match_form=match_form("supplier_name")).rows.selectExpr(
        ROW_NUMBER_COL, "supplier_name AS clean_name", "match_form"
    )


def emails_repair(spark: SparkSession, source: str) -> DataFrame:
    """Strip accents from the local part of each email address and insert a missing ``@``."""
    inputs = InputFolder(spark, source)
    domains = inputs.mail_domains

    def build_preview(plan: CleaningPlan) -> DataFrame:
        plan = plan.apply(contacts.email, "email", domains)
        return _select_per_row(
            plan,
            "email AS clean_email",
            "email_action AS action",
            "email_valid AS valid",
        )

    return _union_previews(inputs, [EMPLOYEES, CUSTOMERS, SUPPLIERS], build_preview)


def phones_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Normalize phone numbers to the ten-digit national format and report whether each is a valid mobile number."""

    def build_preview(plan: CleaningPlan) -> DataFrame:
        changed_sql = "phone IS DISTINCT FROM raw_phone AS changed"
        return _select_per_row(
            plan.apply(contacts.phone, "phone"),
            "phone AS clean_phone",
            "phone_valid AS valid",
            changed_sql,
        )

    return _union_previews(
        InputFolder(spark, source), [CUSTOMERS, SUPPLIERS], build_preview
    )


def addresses_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract the shipping street, district and city, and report whether the JSON was valid, repaired or unusable."""
    plan = _init_cleaning_all_rows(InputFolder(spark, source), ORDERS).apply(
        contacts.address, "shipping_address"
    )
    return plan.rows.selectExpr(
        ROW_NUMBER_COL,
        "addr_street",
        "addr_district",
        "addr_city",
        "shipping_address_outcome AS outcome",
    )


def declared_rules_check(
    spark: SparkSession,
    source: str,
    rules: Sequence[Rule] = ORDER_BOOK_RULES,
    tables: Sequence[str] = ORDER_BOOK_TABLES,
) -> DataFrame:
    """Validate typed ``tables`` against declarative rules and count violations by table, ID and rule."""
    inputs = InputFolder(spark, source)
    return check_rules(dict(zip(tables, map_concurrently(inputs.scan, tables))), rules)


def _init_cleaning_all_rows(inputs: InputFolder, table: Table) -> CleaningPlan:
    return CleaningPlan.of(table, inputs.raw(table), remaining=inputs.raw(table))


def _union_previews(
    inputs: InputFolder,
    tables: Iterable[Table],
    build_preview: Callable[[CleaningPlan], DataFrame],
) -> DataFrame:
    return union_all(
        map_concurrently(
            lambda table: build_preview(_init_cleaning_all_rows(inputs, table)), tables
        )
    )


def _select_per_row(plan: CleaningPlan, *columns: str) -> DataFrame:
    return plan.rows.selectExpr(
        f"{quoted(plan.table.name)} AS table_name", ROW_NUMBER_COL, *columns
    )


def _unpivot_fields(
    plan: CleaningPlan, fields: Iterable[str], select_template: str
) -> DataFrame:
    """Unpivot to one row per input row and field. ``select_template`` is SQL with a ``{field}`` placeholder."""
    structs_sql = ", ".join(
        f"struct({quoted(field)} AS field, {select_template.format(field=field)})"
        for field in fields
    )
    return _select_per_row(plan, f"inline(array({structs_sql}))")
