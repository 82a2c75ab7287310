"""Numeric string parsing, and monetary arithmetic without floating-point error."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    expr,
    floor,
    lit,
    regexp_extract,
    replace,
    rlike,
    try_multiply,
    when,
)

from scrubline.functions import decimals
from scrubline.functions.text import WHITESPACE_PATTERN, ColumnOrName, as_column, trim

# Values at or above this magnitude are data entry errors and are treated as unparseable.
MAX_INTEGER_DIGITS = 15
MAGNITUDE_LIMIT = 10.0**MAX_INTEGER_DIGITS
EXACT_DECIMAL_TYPE = f"decimal({MAX_INTEGER_DIGITS + 16},16)"

# Minimum scale that Spark preserves in a decimal sum or product, regardless of its precision.
SAFE_PLACES = 6

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Fast path: most values are plain integers below the limit and need no further validation.
_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"

# Values that a cast might round or reject: a long run of digits, or an exponent that is negative or above 19.
_UNSAFE_CAST_PATTERN = r"[0-9]{17}|[eE](?!\+?[01]?[0-9](?![0-9]))"


@dataclass(frozen=True)
class ParsedNumber:
    """A number's ``decimal`` value from :func:`to_decimal`, paired with its original full-precision ``text``."""

    decimal: Column
    text: Column

    @classmethod
    def of(cls, cell: ColumnOrName) -> ParsedNumber:
        """Parse a number from a string column."""
        return cls(to_decimal(cell), as_column(cell))

    @classmethod
    def whole(cls, number: ColumnOrName) -> ParsedNumber:
        """Wrap an integer column that has already been parsed or computed."""
        return cls(as_column(number), as_column(number).cast("string"))

    @property
    def is_long(self) -> Column:
        """Whether the scale exceeds ``SAFE_PLACES``, so arithmetic must use the text; null if unparseable."""
        return self.decimal != F.round(self.decimal, SAFE_PLACES)


def extract_leading_number(cell: ColumnOrName) -> Column:
    """Extract the leading number as a string (``15`` from ``15 kg``), or an empty string if there is none."""
    return regexp_extract(cell, rf"\A{WHITESPACE_PATTERN}*+({_NUMBER_PATTERN})", 1)


def normalize_decimal_separator(cell: ColumnOrName) -> Column:
    """Replace every comma with a decimal point."""
    return replace(cell, lit(","), lit("."))


def to_double(cell: ColumnOrName) -> Column:
    """Parse a double, or return null. Stricter than a cast, which accepts ``NaN``, ``Infinity`` and ``12d``."""
    value = trim(cell).try_cast("double")
    # A value just below the limit rounds up to it as a double, but its first significant digit is still 9.
    in_range = (F.abs(value) < MAGNITUDE_LIMIT) | (
        (F.abs(value) == MAGNITUDE_LIMIT) & rlike(cell, lit(r"\A[^1-9]*+9"))
    )
    return _read(
        cell, "double", when(in_range, value + 0.0)
    )  # Adding zero normalizes -0.0 to 0.0.


def to_decimal(cell: ColumnOrName) -> Column:
    """Parse a decimal with scale 16, or return null. Accepts the same inputs as :func:`to_double`.

    If the input has more decimal places, explicitly or through its exponent, the result still rounds, truncates and
    compares like the exact value.
    """
    text = trim(cell)
    castable = when(
        text.rlike(_UNSAFE_CAST_PATTERN),
        decimals.normalize_decimal_text(text, MAX_INTEGER_DIGITS),
    ).otherwise(text)
    return _read(cell, EXACT_DECIMAL_TYPE, castable.try_cast(EXACT_DECIMAL_TYPE))


def _read(cell: ColumnOrName, data_type: str, fallback: Column) -> Column:
    """Cast plain integers directly to ``data_type`` and use ``fallback`` for other numeric strings.

    Non-numeric strings never reach a cast, since each failed cast costs a JVM exception.
    """
    cell = as_column(cell)
    is_number = rlike(
        cell, lit(rf"\A{WHITESPACE_PATTERN}*+{_NUMBER_PATTERN}{WHITESPACE_PATTERN}*+\z")
    )
    return when(
        rlike(cell, lit(_PLAIN_INTEGER_PATTERN)),
        cell.try_cast("bigint").cast(data_type),
    ).when(is_number, fallback)


def round_half_even(number: ColumnOrName, scale: int = 0) -> Column:
    """Round half-even to a multiple of ``10 ** -scale`` (``scale <= 0``). Returns a bigint, or null on overflow."""
    return bround(number, scale).try_cast("bigint")


def round_half_up(number: Column, scale: int = 0) -> Column:
    """Round to a multiple of ``10 ** -scale`` as a decimal. Ties round toward positive infinity: -2.5 gives -2."""
    return floor(number + expr(f"{5 / 10 ** (scale + 1)}BD"), scale)


def times(number: ParsedNumber, multiplier: Column, less: int = 0) -> Column:
    """Compute ``(number - less) * multiplier`` for a bigint ``multiplier``; null at magnitudes of 1e21 or more.

    The result rounds like the exact product. The integer and fractional parts are multiplied separately, since no
    decimal type fits both products.
    """
    factor = multiplier.cast("decimal(19,0)")
    integer_part = number.decimal.cast("bigint")
    fraction = (number.decimal - integer_part).cast("decimal(16,16)")
    fraction_product = when(
        number.is_long, decimals.multiply_fraction(number.text, multiplier)
    ).otherwise(fraction * factor)
    return ((integer_part - less).cast("decimal(16,0)") * factor).try_cast(
        "decimal(21,0)"
    ) + fraction_product


def apply_discount(
    amount: Column, discount_pct: ParsedNumber, scale: int = 0
) -> Column:
    """Apply a percentage discount to an integer amount, rounding half-even to ``scale <= 0``; null on overflow.

    An unparseable percentage is treated as 0.
    """
    discount = ParsedNumber(coalesce(discount_pct.decimal, lit(0)), discount_pct.text)
    return (bround(times(discount, amount, less=100), scale - 2) / -100).try_cast(
        "bigint"
    )


def is_total_within_tolerance(
    total: ParsedNumber, price: ParsedNumber, quantity: Column, tolerance_pct: int
) -> Column:
    """Check whether ``total`` is within ``tolerance_pct`` percent of ``price * quantity``.

    Expects a positive price and an integer quantity. Returns null if any input is unparseable.
    """
    total_decimal, price_decimal = (
        number.decimal.try_cast(f"decimal(22,{SAFE_PLACES})")
        for number in (total, price)
    )
    expected_total = price_decimal * quantity.cast(f"decimal({MAX_INTEGER_DIGITS},0)")

    def compare_to_bound(bound_pct: int) -> Column:
        return decimals.compare_products(
            total.text, lit(100), price.text, quantity * bound_pct
        )

    needs_limbs = (
        total.decimal.isNotNull()
        & price.decimal.isNotNull()
        & (total.is_long | price.is_long)
    )
    limb_check = (compare_to_bound(100 - tolerance_pct) >= 0) & (
        compare_to_bound(100 + tolerance_pct) <= 0
    )
    decimal_check = (
        try_multiply(F.abs(total_decimal - expected_total), lit(100))
        <= expected_total * tolerance_pct
    )
    return when(needs_limbs, limb_check).otherwise(decimal_check)


def format_number_sql(number: str) -> str:
    """Build SQL to format a number in its shortest plain form: ``25`` and ``2.5``, never ``25.0`` or ``1.0E7``."""
    return f"format_number({number}, concat('0.', repeat('#', 340)))"


def integer_sum_sql(amount: str) -> str:
    """Build SQL to sum integers as a wide decimal, 0 if there are none. Downcast only at the end, with ``try_cast``."""
    return f"coalesce(sum(CAST({amount} AS DECIMAL(38,0))), 0)"


def percent_sql(part: str, total: str) -> str:
    """Build SQL for an unrounded percentage, null if the total is 0."""
    return f"try_divide(100 * CAST({part} AS DOUBLE), CAST({total} AS DOUBLE))"


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio of non-negative integers, rounded half-even on its exact value; null if undefined.

    The remainder determines the rounding direction, since decimal division would already have rounded the result.
    """
    dividend = f"CAST({numerator} AS DECIMAL(38,0)) * {10**scale}"
    divisor = f"nullif(CAST({denominator} AS DECIMAL(38,0)), 0)"
    remainder = f"({dividend} % {divisor})"
    quotient = f"(({dividend} - {remainder}) / {divisor})"
    return f"CAST(bround({quotient} + 0.5 + 0.25 * int(sign(2 * {remainder} - {divisor}))) AS DOUBLE) / {10**scale}"
