"""The cleaning plans for suppliers, inventory, purchase orders and stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.numbers import ParsedNumber, format_number_sql
from scrubline.functions.text import is_blank, lookup_key
from scrubline.labels import ACTIVE, INACTIVE, NO, YES
from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules import contacts, dates, numbers, text
from scrubline.sources.dictionaries import MailDomains
from scrubline.sources.tables import INVENTORY, MOVEMENTS, PURCHASES, SUPPLIERS

# Canonical payment terms and the keywords that match them, in priority order.
PAYMENT_TERMS = {
    "NET30": ("30",),
    "NET60": ("60",),
    "COD": ("cod", "cash", "tra ngay", "trả ngay"),
}

# Raw values that indicate an active supplier.
ACTIVE_VALUES = ("true", "1", "hoạt động")

DELIVERY_DATE_ORDER = dates.DateOrder(
    "EXPECTED_BEFORE_ORDER",
    earlier="order_date",
    later="expected_date",
    labels={"order_date": "order", "expected_date": "expected"},
)


def clean_suppliers(raw: DataFrame, mail_domains: MailDomains) -> CleaningPlan:
    """Standardize supplier names, contact details, payment terms and active status."""
    return (
        CleaningPlan.of(SUPPLIERS, raw)
        .apply(standardize_supplier)
        .apply(contacts.email, "email", mail_domains)
    )


def clean_inventory(raw: DataFrame) -> CleaningPlan:
    """Clean stock figures and locations, check stock limits and mark items for reorder."""
    return (
        CleaningPlan.of(INVENTORY, raw)
        .apply(numbers.read_exact, *INVENTORY.numbers)
        .apply(numbers.whole_or_zero, *INVENTORY.numbers)
        .apply(numbers.no_negative_stock, "stock_qty")
        .apply(stock_limits)
        .apply(
            numbers.flag_not_positive,
            "unit_cost_vnd",
            "COST",
            "unit_cost_vnd",
            value="unit_cost_vnd",
        )
        .apply(text.fill_blank, "warehouse_location", "LOCATION_FILLED")
        .apply(dates.read_all)
    )


def clean_purchases(raw: DataFrame, remaining: DataFrame | None = None) -> CleaningPlan:
    """Validate purchase order dates, fix currency labels and totals, and normalize the status.

    Callers that have already deduplicated ``raw`` can pass the result as ``remaining``.
    """
    return (
        CleaningPlan.of(PURCHASES, raw, remaining)
        .apply(dates.read_all)
        .apply(dates.check_order, DELIVERY_DATE_ORDER)
        .apply(numbers.currency)
        .new_section()
        .apply(numbers.read_exact, *PURCHASES.numbers)
        .apply(numbers.whole_or_zero, "unit_cost_vnd")
        .set(quantity="bigint(ifnull(quantity_read, 0))", status=lookup_key("status"))
        .apply(
            numbers.flag_not_positive,
            "unit_cost_vnd",
            "COST",
            "unit_cost_vnd",
            value="unit_cost_vnd",
        )
        .apply(
            numbers.total,
            "total_amount",
            price=ParsedNumber.whole("unit_cost_vnd"),
            quantity="quantity",
        )
    )


def clean_movements(
    raw: DataFrame, aliases: DataFrame, remaining: DataFrame | None = None
) -> CleaningPlan:
    """Standardize stock movement types, fix quantity signs, parse dates and fill blank warehouses.

    Callers that have already deduplicated ``raw`` can pass the result as ``remaining``.
    """
    is_negative_adjustment = "quantity_read < 0 AND NOT wrong_sign"
    return (
        CleaningPlan.of(MOVEMENTS, raw, remaining)
        .apply(movement_type, aliases)
        .apply(numbers.read, "quantity")
        .apply(quantity_sign)
        .log(
            "QTY_NEGATIVE_ADJUSTMENT_VALID",
            "quantity",
            is_negative_adjustment,
            new=format_number_sql("quantity"),
        )
        .apply(text.fill_blank, "warehouse", "WAREHOUSE_FILLED")
        .apply(dates.read_all)
    )


def standardize_supplier(work: CleaningPlan) -> CleaningPlan:
    """Standardize a supplier's name, phone, payment terms and active status."""
    return (
        work.apply(text.company_name, "supplier_name")
        .apply(contacts.phone, "phone")
        .apply(text.keyword_class, "payment_terms", PAYMENT_TERMS, "PAYMENT_TERMS")
        .apply(
            text.truth_label,
            "is_active",
            ACTIVE_VALUES,
            ACTIVE,
            INACTIVE,
            "IS_ACTIVE_NORMALIZED",
        )
    )


def stock_limits(work: CleaningPlan, limited: str = "true") -> CleaningPlan:
    """Mark items for reorder, and flag ``max_stock`` violations on rows matching the SQL predicate ``limited``."""
    return (
        work.set(
            needs_reorder=f"IF(stock_qty <= reorder_point AND reorder_point > 0, '{YES}', '{NO}')"
        )
        .flag(
            "STOCK_EXCEED_MAX",
            "stock_qty",
            f"{limited} AND stock_qty > max_stock",
            value="concat('stock=', stock_qty, ' > max=', max_stock)",
        )
        .flag(
            "REORDER_GT_MAX",
            "reorder_point × max_stock",
            f"{limited} AND reorder_point >= max_stock",
            value="concat('reorder=', reorder_point, ' >= max=', max_stock)",
        )
    )


def movement_type(work: CleaningPlan, aliases: DataFrame) -> CleaningPlan:
    """Map the type to IN, OUT, RETURN or ADJUSTMENT. Unknown types are flagged and left unchanged.

    Adds ``cites_purchase``, which limits the purchase order foreign key check to receipts and returns that reference one.
    """
    return (
        work.apply(text.look_up, "movement_type", aliases)
        .set(
            unknown_type="movement_type_alias IS NULL",
            movement_type="ifnull(movement_type_alias, movement_type)",
        )
        .set(
            cites_purchase=expr("movement_type IN ('IN', 'RETURN')")
            & ~is_blank("reference_po")
        )
        .log_change("TYPE_NORMALIZED", "movement_type")
        .flag("TYPE_UNKNOWN", "movement_type", "unknown_type")
    )


def quantity_sign(work: CleaningPlan) -> CleaningPlan:
    """Make negative quantities positive, since the type gives the direction. Only stock adjustments may be negative."""
    return (
        work.set(
            wrong_sign="quantity_read < 0 AND movement_type IS DISTINCT FROM 'ADJUSTMENT'"
        )
        .set(quantity="IF(wrong_sign, -quantity_read, ifnull(quantity_read, 0))")
        .log(
            "QTY_SIGN_FIXED",
            "quantity",
            "wrong_sign",
            new=format_number_sql("-quantity_read"),
        )
        .flag("QTY_NEGATIVE", "quantity", "wrong_sign")
    )
