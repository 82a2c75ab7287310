"""The cleaning plan for store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scrubline.functions.dates import DateFormats
from scrubline.functions.numbers import round_half_even
from scrubline.labels import UNKNOWN_CUSTOMER
from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules import dates, numbers, text
from scrubline.sources.tables import SALES

# No product costs less than this, so smaller amounts are assumed to have been entered in thousands.
MIN_PLAUSIBLE_AMOUNT = 100_000


def clean_sales(raw: DataFrame, aliases: DataFrame) -> CleaningPlan:
    """Clean sales. Only this table drops rows for an invalid value, as an undated sale has no reporting period."""
    return (
        CleaningPlan.of(SALES, raw)
        .apply(require_sale_date)
        .apply(dates.log_reading, "sale_date", ["DATE_FORMAT_INFERRED"])
        .apply(standardize_labels, aliases)
        .apply(numbers.read_exact, "amount", "quantity", "discount_pct")
        .set(
            typed_amount=round_half_even("amount_read"),
            quantity="bigint(quantity_read)",
        )
        .apply(amount_against_status)
        .apply(numbers.discount, "amount")
    )


def require_sale_date(
    work: CleaningPlan, layouts: DateFormats | None = None
) -> CleaningPlan:
    """Parse the sale date, drop rows without a valid one and derive month and quarter."""
    return (
        work.apply(dates.read_all, layouts)
        .reject("sale_date", "sale_date IS NULL", "PARSE_ERROR")
        .set(month="month(sale_date)", quarter="quarter(sale_date)")
    )


def standardize_labels(work: CleaningPlan, aliases: DataFrame) -> CleaningPlan:
    """Standardize region and salesperson, and fill null customer ids with a placeholder."""
    return (
        work.apply(
            text.category, "region", aliases, "REGION_NORMALIZED", into="clean_region"
        )
        .apply(text.person_name, "salesperson", aliases)
        .apply(text.fill_null, "customer_id", UNKNOWN_CUSTOMER)
    )


def amount_against_status(work: CleaningPlan) -> CleaningPlan:
    """Rescale integer ``typed_amount`` values entered in thousands and check each sign against the status.

    Sign conflicts are logged but never corrected, because either the sign or the status could be wrong.
    """
    return (
        work.set(returned="lower(status) <=> 'returned'")
        .set(
            in_thousands=f"typed_amount > 0 AND typed_amount < {MIN_PLAUSIBLE_AMOUNT} AND NOT returned"
        )
        .set(amount="IF(in_thousands, typed_amount * 1000, typed_amount)")
        .log("AMOUNT_STATUS_CONFLICT", "amount", "typed_amount < 0 AND NOT returned")
        .log("AMOUNT_NEGATIVE_RETURNED", "amount", "typed_amount < 0 AND returned")
        .log("AMOUNT_POSITIVE_RETURNED", "amount", "typed_amount > 0 AND returned")
        .log("AMOUNT_UNIT_FIXED", "amount", "in_thousands")
    )
