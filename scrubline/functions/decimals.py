"""Decimals of any length, for the few cells that no decimal type can hold.

A number is parsed into a struct that stands for ``sign * 0.digits * 10 ** point``. For arithmetic its digits are cut
into limbs, each limb is multiplied on its own, and the carries run from the last limb to the first. The work is linear
in the length of the cell, and the zeros that an exponent stands for are never written out.

All functions take texts that are shaped like a number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    concat,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    rpad,
    rtrim,
    signum,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

LIMB_DIGITS = 15

_LIMB_TYPE = f"decimal({LIMB_DIGITS},{LIMB_DIGITS})"
_FACTOR_TYPE = "decimal(19,0)"
_SUM_TYPE = f"decimal({LIMB_DIGITS + 21},{LIMB_DIGITS + 1})"

# Behind this many zeros, digits times any factor stay below the first limb, so more zeros would change no result.
_MAX_PADDING_ZEROS = 3 * LIMB_DIGITS


def normalize_decimal_text(text: Column, whole_digits: int) -> Column:
    """The number without exponent and with 16 places at most; null if it has more than ``whole_digits`` before them.

    Of a longer fraction, the first digit after the 15th that is not 0 takes the last place. Unlike rounding, that makes
    no ties and no whole numbers, so the result rounds, truncates and compares just as the number would.
    """

    def write(number: Column) -> Column:
        sign = when(number["sign"] < 0, "-0").otherwise("0")
        whole = rpad(
            number["digits"], _clamp_count(number["point"], whole_digits), lit("0")
        )
        places = regexp_replace(
            _fraction_digits(number, lit(0)),
            rf"\A([0-9]{{{LIMB_DIGITS}}})0*+([1-9]).*+",
            "$1$2",
        )
        return when(
            number["point"] <= whole_digits, concat(sign, whole, lit("."), places)
        )

    return _with_parsed_numbers(write, text)


def multiply_fraction(text: Column, factor: Column) -> Column:
    """What follows the number's point, with its sign, times a bigint.

    The first 15 places are exact, and a 5 in the 16th stands for any remainder, however far behind it begins.
    """

    def multiply(number: Column) -> Column:
        signed = _signed(number, factor)
        return _propagate_carries(
            transform(_split_limbs(number, lit(0)), lambda limb: limb * signed)
        )

    return _with_parsed_numbers(multiply, text)


def compare_products(
    one: Column, one_factor: Column, other: Column, other_factor: Column
) -> Column:
    """-1, 0 or 1: the sign of ``one * one_factor - other * other_factor``, for two number texts and two bigints."""

    def subtract(left: Column, right: Column) -> Column:
        def difference(left_limb: Column, right_limb: Column) -> Column:
            zero = lit(0).cast(_LIMB_TYPE)
            minuend = coalesce(left_limb, zero) * _signed(left, one_factor)
            return minuend - coalesce(right_limb, zero) * _signed(right, other_factor)

        point = greatest(left["point"], right["point"])
        return signum(
            _propagate_carries(
                zip_with(
                    _split_limbs(left, point), _split_limbs(right, point), difference
                )
            )
        ).cast("int")

    return _with_parsed_numbers(subtract, one, other)


def _with_parsed_numbers(body: Callable[..., Column], *texts: Column) -> Column:
    """``body`` of the numbers in ``texts``, each of which is parsed once however often the body mentions it."""
    numbers = array(array(*map(_parse_number, texts)))
    return transform(
        numbers, lambda parsed: body(*(parsed[place] for place in range(len(texts))))
    )[0]


def _parse_number(text: Column) -> Column:
    """``digits`` has no zeros at either end. Exponents beyond 30 digits are not told apart from each other."""
    zero = lit("0")
    digits = ltrim(replace(regexp_extract(text, "[0-9.]++", 0), lit(".")), zero)
    places = length(regexp_extract(text, r"\.([0-9]*+)", 1))
    typed = regexp_extract(concat(text, lit(" e0")), "[eE]([+-]?[0-9]++)", 1)
    exponent = coalesce(
        typed.try_cast("decimal(30,0)"),
        (F.sign(typed.cast("double")) * 1e30).cast("decimal(31,0)"),
    )
    return struct(
        when(text.rlike(r"\A[^0-9.]*-"), -1).otherwise(1).alias("sign"),
        rtrim(digits, zero).alias("digits"),
        when(digits != "", length(digits) - places + exponent)
        .otherwise(0)
        .alias("point"),
    )


def _fraction_digits(number: Column, point: Column) -> Column:
    """The digits behind the point of ``number / 10 ** point``, which must have a limb at most before it."""
    zeros = repeat(lit("0"), _clamp_count(point - number["point"], _MAX_PADDING_ZEROS))
    return concat(
        zeros,
        substr(
            number["digits"], _clamp_count(number["point"] - point, LIMB_DIGITS) + 1
        ),
    )


def _split_limbs(number: Column, point: Column) -> Column:
    """A :func:`_fraction` in pieces, each read as if it stood right behind the point."""
    pieces = regexp_extract_all(
        _fraction_digits(number, point), lit(f".{{1,{LIMB_DIGITS}}}"), 0
    )
    return transform(pieces, lambda piece: concat(lit("0."), piece).cast(_LIMB_TYPE))


def _propagate_carries(limbs: Column) -> Column:
    """The number that multiplied limbs stand for.

    A limb passes on the mean of its floor and ceiling: its whole part, and a half for whatever it keeps back.
    """
    half_unit = expr(f"5e-{LIMB_DIGITS + 1}BD")

    def add(behind: Column, limb: Column) -> Column:
        carry = (floor(behind) + ceil(behind)).cast("decimal(21,0)") * half_unit
        return (limb.cast(_SUM_TYPE) + carry.cast(_SUM_TYPE)).cast(_SUM_TYPE)

    return aggregate(reverse(limbs), lit(0).cast(_SUM_TYPE), add)


def _signed(number: Column, factor: Column) -> Column:
    return (factor.cast(_FACTOR_TYPE) * number["sign"]).cast(_FACTOR_TYPE)


def _clamp_count(number: Column, most: int) -> Column:
    return least(greatest(number, lit(0)), lit(most)).cast("int")
