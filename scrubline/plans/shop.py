"""The cleaning plans for the web shop: customers, products and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit, lower

from scrubline.functions.numbers import normalize_decimal_separator
from scrubline.functions.text import quoted, trim_to_null
from scrubline.labels import UNKNOWN_STATUS
from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules import contacts, dates, numbers, text
from scrubline.sources.dictionaries import MailDomains
from scrubline.sources.tables import CUSTOMERS, ORDERS, PRODUCTS

MAX_PLAUSIBLE_PRICE = 100_000_000
SHIPPING_DATE_ORDER = dates.DateOrder(
    "SHIP_BEFORE_ORDER",
    earlier="order_date",
    later="ship_date",
    labels={"ship_date": "ship", "order_date": "order"},
)

# Audit log placeholder for a total labeled as USD: "(recalculated from unit_price × qty)".
TOTAL_PENDING_LABEL = "(tính lại từ unit_price × qty)"


def clean_customers(
    raw: DataFrame, aliases: DataFrame, mail_domains: MailDomains
) -> CleaningPlan:
    """Standardize customer names, contact details, membership tiers and dates."""
    return (
        CleaningPlan.of(CUSTOMERS, raw)
        .apply(text.category, "membership_tier", aliases, "TIER_NORMALIZED")
        .apply(text.person_name, "full_name")
        .apply(contacts.email, "email", mail_domains)
        .apply(contacts.phone, "phone")
        .apply(dates.read_all)
    )


def clean_products(raw: DataFrame) -> CleaningPlan:
    """Clean product status, stock and weight, and flag non-positive prices without correcting them."""
    return (
        CleaningPlan.of(PRODUCTS, raw)
        .apply(product_status)
        .apply(numbers.read_exact, "price_vnd", "stock_qty")
        .apply(
            numbers.read_exact_from,
            {"weight_kg": normalize_decimal_separator("weight_kg")},
        )
        .set(
            price_vnd="bigint(bround(price_vnd_read))",
            stock_qty="bigint(ifnull(stock_qty_read, 0))",
            weight_kg="double(bround(weight_kg_read, 2))",
        )
        .apply(numbers.flag_not_positive, "price_vnd", "PRICE", "price_vnd_read")
        .apply(numbers.no_negative_stock, "stock_qty")
        .apply(flag_weight, given="raw_weight_kg IS NOT NULL")
    )


def clean_orders(raw: DataFrame, remaining: DataFrame | None = None) -> CleaningPlan:
    """Fix order currency labels and totals, parse addresses and derive the discounted amount.

    Callers that have already deduplicated ``raw``, such as streaming jobs, can pass the result as ``remaining``.
    """
    return (
        CleaningPlan.of(ORDERS, raw, remaining)
        .apply(dates.read_all)
        .apply(dates.check_order, SHIPPING_DATE_ORDER)
        .apply(numbers.currency)
        .log(
            "TOTAL_WILL_RECALCULATE",
            "total_amount",
            "currency_mislabelled",
            new=quoted(TOTAL_PENDING_LABEL),
        )
        .new_section()
        .apply(numbers.read_exact, *ORDERS.numbers)
        .set(quantity="bigint(quantity_read)")
        .apply(flag_unit_price)
        .new_section()
        .apply(
            numbers.total,
            "total_amount",
            price=numbers.typed("unit_price_vnd"),
            quantity="quantity",
        )
        .apply(numbers.whole_or_zero, "unit_price_vnd")
        .apply(numbers.discount, "total_amount", places=-2)
        .new_section()
        .apply(contacts.address, "shipping_address")
    )


def product_status(work: CleaningPlan) -> CleaningPlan:
    """Lowercase the status and replace blanks with ``unknown``."""
    status = ifnull(lower(trim_to_null("status")), lit(UNKNOWN_STATUS))
    return work.set(status=status).log_change("STATUS_NORMALIZED", "status")


def flag_weight(work: CleaningPlan, given: str) -> CleaningPlan:
    """Flag non-positive weights, and unparseable weights on rows matching the SQL predicate ``given``."""
    work = work.flag(
        "WEIGHT_UNPARSEABLE", "weight_kg", f"{given} AND weight_kg_read IS NULL"
    )
    return work.flag("WEIGHT_INVALID", "weight_kg", "weight_kg_read <= 0")


def flag_unit_price(work: CleaningPlan) -> CleaningPlan:
    """Flag unit prices that are unparseable, non-positive or unusually high."""
    work = work.flag(
        "PRICE_INVALID", "unit_price_vnd", "(unit_price_vnd_read > 0) IS NOT TRUE"
    )
    return work.flag(
        "PRICE_OUTLIER",
        "unit_price_vnd",
        f"unit_price_vnd_read > {MAX_PLAUSIBLE_PRICE}",
    )
