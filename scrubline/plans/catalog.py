"""Registry of the cleaning plan and data quality expectations for each table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from scrubline.functions.text import quoted
from scrubline.labels import ACTIVE, BASE_CURRENCY, INACTIVE, UNKNOWN, UNKNOWN_STATUS
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.expectations import (
    Expectation,
    allowed,
    check,
    in_range,
    not_null,
)
from scrubline.plans import sales, shop, staff, supply_chain
from scrubline.rules.links import check_links
from scrubline.session import map_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import (
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    Table,
    get_foreign_keys,
)

PLANS: dict[Table, Callable[[DataFrame, InputFolder], CleaningPlan]] = {
    SALES: lambda raw, inputs: sales.clean_sales(raw, inputs.aliases),
    EMPLOYEES: lambda raw, inputs: staff.clean_staff(
        raw, inputs.aliases, inputs.mail_domains
    ),
    CUSTOMERS: lambda raw, inputs: shop.clean_customers(
        raw, inputs.aliases, inputs.mail_domains
    ),
    PRODUCTS: lambda raw, _: shop.clean_products(raw),
    ORDERS: lambda raw, _: shop.clean_orders(raw),
    SUPPLIERS: lambda raw, inputs: supply_chain.clean_suppliers(
        raw, inputs.mail_domains
    ),
    INVENTORY: lambda raw, _: supply_chain.clean_inventory(raw),
    PURCHASES: lambda raw, _: supply_chain.clean_purchases(raw),
    MOVEMENTS: lambda raw, inputs: supply_chain.clean_movements(raw, inputs.aliases),
}

EXPECTATIONS: dict[Table, Callable[[InputFolder], list[Expectation]]] = {
    SALES: lambda _: [
        not_null("sale_date"),
        not_null("clean_region"),
        in_range("discount_pct", 0, 100),
        in_range("month", 1, 12),
        in_range("quarter", 1, 4),
    ],
    EMPLOYEES: lambda inputs: [
        in_range("age", *staff.AGE_RANGE),
        in_range("perf_score", *staff.SCORE_RANGE),
        in_range("leave_days", *staff.LEAVE_DAYS_RANGE),
        in_range("salary_vnd", 0),
        _expect_canonical_value("gender", inputs.aliases),
    ],
    CUSTOMERS: lambda inputs: [
        _expect_canonical_value("membership_tier", inputs.aliases)
    ],
    PRODUCTS: lambda _: [
        in_range("stock_qty", 0),
        allowed("status", ["active", "inactive", UNKNOWN_STATUS]),
    ],
    ORDERS: lambda _: [not_null("discount_pct"), allowed("currency", [BASE_CURRENCY])],
    SUPPLIERS: lambda _: [
        allowed("is_active", [ACTIVE, INACTIVE]),
        allowed("payment_terms", list(supply_chain.PAYMENT_TERMS), advisory=True),
    ],
    INVENTORY: lambda _: [in_range("stock_qty", 0)],
    PURCHASES: lambda _: [allowed("currency", [BASE_CURRENCY])],
    MOVEMENTS: lambda _: [],
}


def plan(inputs: InputFolder, table: Table) -> CleaningPlan:
    """Build a table's standalone cleaning plan, which fully determines its cleaned rows and audit log."""
    return PLANS[table](inputs.raw(table), inputs)


def plan_with_foreign_key_checks(
    inputs: InputFolder,
    table: Table,
    cleaned_tables: Mapping[Table, DataFrame] | None = None,
) -> CleaningPlan:
    """Extend :func:`plan` with foreign key checks against the parents in ``cleaned_tables``.

    Missing parents fall back to their raw tables, which is safe because cleaning never removes or changes an id.
    """
    cleaned_tables = cleaned_tables or {}
    parents = {foreign_key.parent for foreign_key in get_foreign_keys(table)}
    return plan(inputs, table).apply(
        check_links,
        {**inputs.raw_tables(parents - set(cleaned_tables)), **cleaned_tables},
    )


def clean_tables(inputs: InputFolder, *tables: Table) -> list[DataFrame]:
    """Return the cleaned tables as lazy DataFrames, so that queries benefit from column pruning."""
    return map_concurrently(lambda table: plan(inputs, table).clean(), tables)


def validate(
    inputs: InputFolder, table: Table, cleaned: DataFrame, stored: bool = False
) -> DataFrame:
    """Validate a cleaned table, ``stored`` or not, and return one row per expectation with its violation count."""
    return check(cleaned, table.name, EXPECTATIONS[table](inputs), stored)


def _expect_canonical_value(field: str, aliases: DataFrame) -> Expectation:
    return allowed(
        field,
        [UNKNOWN],
        listed_in=aliases.filter(f"field_name = {quoted(field)}").select("canonical"),
    )
