"""Cleaning rules for amounts and quantities.

The rules use ``<field>_read``, the parsed input value, which :func:`read` or :func:`read_exact` must add first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, ifnull, lit, upper, when

from scrubline.functions.numbers import (
    ParsedNumber,
    apply_discount,
    is_total_within_tolerance,
    format_number_sql,
    round_half_even,
    times,
    to_decimal,
    to_double,
)
from scrubline.functions.text import trim
from scrubline.labels import BASE_CURRENCY, MISLABELLED_CURRENCY
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.quantiles import compute_distribution, quantile_sql

# A total may differ from price times quantity by this percentage before it is recalculated.
TOTAL_TOLERANCE_PCT = 1


def read(work: CleaningPlan, *fields: str) -> CleaningPlan:
    """Add ``<field>_read`` as a double, or null if the value cannot be parsed."""
    return work.set({f"{field}_read": to_double(f"raw_{field}") for field in fields})


def read_exact(work: CleaningPlan, *fields: str) -> CleaningPlan:
    """Add ``<field>_read`` as a decimal, for values that will be rounded or multiplied."""
    return work.apply(read_exact_from, {field: col(f"raw_{field}") for field in fields})


def read_exact_from(work: CleaningPlan, cells: Mapping[str, Column]) -> CleaningPlan:
    """Like :func:`read_exact`, but for preprocessed columns keyed by field. Inputs are kept as ``<field>_text``."""
    work = work.set({f"{field}_text": text_col for field, text_col in cells.items()})
    return work.set({f"{field}_read": to_decimal(f"{field}_text") for field in cells})


def typed(field: str) -> ParsedNumber:
    """Return the full-precision value of a field already parsed as a decimal."""
    return ParsedNumber(col(f"{field}_read"), col(f"{field}_text"))


def whole_or_zero(work: CleaningPlan, *fields: str) -> CleaningPlan:
    """Round half-even to integers, defaulting unparseable values to 0."""
    return work.set(
        {field: f"bigint(bround(ifnull({field}_read, 0)))" for field in fields}
    )


def zero_if_unreadable(work: CleaningPlan, field: str) -> CleaningPlan:
    """Cast the field to double, defaulting unparseable values (such as a missing discount) to 0."""
    filled_plan = work.set({field: ifnull(to_double(f"raw_{field}"), lit(0.0))})
    return filled_plan.log("FILLED_NULL", field, f"{field}_read IS NULL", new="0")


def no_negative_stock(work: CleaningPlan, field: str) -> CleaningPlan:
    """Clamp negative stock to 0. The field must already be an integer."""
    return work.set({field: f"greatest({field}, 0)"}).apply(
        report_negative_stock, field, f"{field}_read < 0"
    )


def report_negative_stock(
    work: CleaningPlan, field: str, negative: str
) -> CleaningPlan:
    """Log negative stock that was reset to 0, and flag it because the root cause still needs review."""
    return work.log("STOCK_NEGATIVE_ZEROED", field, negative).flag(
        "STOCK_NEGATIVE", field, negative
    )


def reset_outside(
    work: CleaningPlan, field: str, low: int, high: int, action: str
) -> CleaningPlan:
    """Cast the field to an integer, replacing unparseable or out-of-range values with 0."""
    in_range = f"{field}_read BETWEEN {low} AND {high}"
    return (
        work.set({field: f"IF({in_range}, bigint({field}_read), 0)"})
        .log(action, field, f"NOT {in_range}")
        .log("FILLED_NULL", field, f"{field}_read IS NULL")
    )


def median_outside(
    work: CleaningPlan, field: str, low: int, high: int, fallback: int, action: str
) -> CleaningPlan:
    """Impute unparseable or out-of-range values with the exact median of the valid values."""
    in_range = f"{field}_read BETWEEN {low} AND {high}"
    distribution_df = compute_distribution(
        work.rows.filter(in_range), [], f"{field}_read"
    )
    median = distribution_df.selectExpr(
        f"double(ifnull({quantile_sql(0.5)}, {fallback}))"
    ).scalar()
    imputed_plan = work.set(
        {field: when(expr(in_range), to_double(f"raw_{field}")).otherwise(median)}
    )
    return imputed_plan.log(
        action, field, f"({in_range}) IS NOT TRUE", new=format_number_sql(field)
    )


def flag_not_positive(
    work: CleaningPlan, field: str, code: str, number: str, value: str | None = None
) -> CleaningPlan:
    """Flag ``<code>_NEGATIVE`` and ``<code>_ZERO`` based on column ``number``. The correct price cannot be inferred."""
    work = work.flag(f"{code}_NEGATIVE", field, f"{number} < 0", value=value)
    return work.flag(f"{code}_ZERO", field, f"{number} = 0", value=value)


def currency(work: CleaningPlan, field: str = "currency") -> CleaningPlan:
    """Relabel USD as VND and flag other currencies. Adds ``<field>_mislabelled``.

    Unit prices are in VND regardless of the label, so no conversion is applied; :func:`total` corrects the total.
    """
    code_col = f"{field}_code"
    mislabelled_col = f"{field}_mislabelled"
    return (
        work.set({code_col: upper(trim(field))})
        .set({mislabelled_col: f"{code_col} = '{MISLABELLED_CURRENCY}'"})
        .set(
            {
                field: f"IF({mislabelled_col} OR {code_col} = '{BASE_CURRENCY}', '{BASE_CURRENCY}', {field})"
            }
        )
        .log("CURRENCY_FIXED", field, mislabelled_col)
        .flag("CURRENCY_UNKNOWN", field, f"{field} IS DISTINCT FROM '{BASE_CURRENCY}'")
    )


def check_total(
    work: CleaningPlan, field: str, price: ParsedNumber, quantity: str
) -> CleaningPlan:
    """Validate totals against price times quantity where both are positive, logging mismatched or unparseable ones.

    ``quantity`` names an integer column. Adds ``<field>_due``, the resulting total before rounding.
    """
    mismatch_col = f"{field}_wrong"
    quantity_col = col(quantity)
    within_tolerance = coalesce(
        is_total_within_tolerance(
            typed(field), price, quantity_col, TOTAL_TOLERANCE_PCT
        ),
        lit(False),
    )
    return (
        work.set(
            {mismatch_col: (price.decimal > 0) & (quantity_col > 0) & ~within_tolerance}
        )
        .set(
            {
                f"{field}_due": when(
                    col(mismatch_col), times(price, quantity_col)
                ).otherwise(expr(f"ifnull({field}_read, 0)"))
            }
        )
        .log("TOTAL_RECALCULATED", field, mismatch_col)
    )


def total(
    work: CleaningPlan, field: str, price: ParsedNumber, quantity: str
) -> CleaningPlan:
    """Correct the total using :func:`check_total` and round it half-even to an integer."""
    return work.apply(check_total, field, price, quantity).set(
        {field: round_half_even(f"{field}_due")}
    )


def discount(
    work: CleaningPlan, amount: str, places: int = 0, field: str = "discount_pct"
) -> CleaningPlan:
    """Derive ``amount_after_discount`` from the integer column ``amount``. Unparseable discounts default to 0."""
    discounted_amount = apply_discount(col(amount), typed(field), places)
    return work.apply(zero_if_unreadable, field).set(
        amount_after_discount=discounted_amount
    )
