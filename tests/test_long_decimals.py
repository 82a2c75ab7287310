"""Check arbitrary-precision amounts and counts against Python's ``Fraction``. The extreme values are synthetic."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, struct

from scrubline.functions import decimals, numbers
from scrubline.plans.sales import clean_sales
from scrubline.plans.shop import clean_orders, clean_products
from scrubline.plans.staff import repair_records
from scrubline.plans.supply_chain import clean_inventory, clean_purchases
from scrubline.sources.dictionaries import build_alias_table
from scrubline.sources.tables import (
    EMPLOYEES,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    ROW_NUMBER_COL,
    SALES,
)
from tests.support import apply_column_function, create_raw_df, settings, collect_tuples


def random_decimal_near(value: Fraction, rng: random.Random) -> str:
    """Format ``value`` at a random scale, varying the last digit by up to one and optionally using an exponent."""
    places = rng.choice([0, 2, 6, 7, 14, 15, 16, 17, 30, 31, 47, 200])
    scaled = math.floor(value * 10**places) + rng.choice([-1, 0, 0, 1])
    exponent = rng.choice([0, 0, rng.randint(-places, 25)])
    digits = str(abs(scaled)).zfill(places + exponent + 1)
    point_index = len(digits) - places - exponent
    suffix = (
        rng.choice(["e{}", "E{:+03}"]).format(exponent)
        if exponent or rng.random() < 0.3
        else ""
    )
    return f"{'-' * (scaled < 0)}{digits[:point_index]}.{digits[point_index:]}{suffix}"


def random_magnitude_int(rng: random.Random, max_digits: int) -> int:
    return rng.randint(1, 10 ** rng.randint(1, max_digits) - 2)


def create_cases_df(spark, table, fields, cases):
    return create_raw_df(
        spark,
        table,
        *(
            {table.id: str(n), **dict(zip(fields, case))}
            for n, case in enumerate(cases)
        ),
    )


def collect_column_values(df, *columns):
    return [values for _, *values in collect_tuples(df, ROW_NUMBER_COL, *columns)]


def as_bigint(number):
    return number if -(2**63) <= number < 2**63 else None


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parsed_decimals_round_truncate_and_compare_like_exact_values(
    spark, either_ansi_mode
):
    rng = random.Random(1)
    ties = [
        Fraction(
            rng.choice([-1, 0, 1]) * random_magnitude_int(rng, 15),
            rng.choice([1, 2, 200]),
        )
        for _ in range(3000)
    ]
    raw_values = [random_decimal_near(tie, rng) for tie in ties]

    def round_and_compare(number: Fraction, tie: Fraction) -> tuple:
        return (
            round(number),
            round(number, 2),
            math.floor(number * 10**15),
            number > tie,
            number == tie,
        )

    for raw, parsed, tie in zip(
        raw_values, apply_column_function(spark, numbers.to_decimal, raw_values), ties
    ):
        assert round_and_compare(Fraction(parsed), tie) == round_and_compare(
            Fraction(raw), tie
        ), raw


def test_huge_exponents_are_not_expanded_and_long_decimals_are_not_truncated(
    spark, either_ansi_mode
):
    sixth = "0.1" + "6" * 1_000_000
    raw_values = [
        f"1e-{'9' * 50}",
        f"-1e-{'9' * 20}",
        f"0e{'9' * 50}",
        f"1e{'9' * 50}",
        f"0.{'0' * 100_000}7e100001",
    ]
    tripled = numbers.times(numbers.ParsedNumber.of("cell"), lit(3))
    actual = apply_column_function(
        spark,
        lambda _: struct(F.sign(tripled), bround(tripled)),
        [*raw_values, sixth, f"{sixth}7"],
    )
    assert list(map(tuple, actual)) == [
        (1, 0),
        (-1, 0),
        (0, 0),
        (None, None),
        (1, 21),
        (1, 0),
        (1, 1),
    ]


def test_compare_products_is_exact_at_any_magnitude(spark):
    rng = random.Random(2)
    cases = [
        ("0", 5, "0e7", 9),
        ("1e-900", 3, "3e-900", 1),
        ("0", 1, "1e-900", 1),
        ("1e-60", 2**63 - 1, "1", 1),
    ]
    for _ in range(2000):
        left = random_decimal_near(Fraction(rng.randint(-(10**6), 10**6), 7), rng)
        left_factor = random_magnitude_int(rng, 18)
        right_factor = random_magnitude_int(rng, 18)
        cases.append(
            (
                left,
                left_factor,
                random_decimal_near(Fraction(left) * left_factor / right_factor, rng),
                right_factor,
            )
        )
    df = spark.createDataFrame(cases, "a string, b bigint, c string, d bigint")
    differences = [Fraction(a) * b - Fraction(c) * d for a, b, c, d in cases]
    actual = [
        sign
        for (sign,) in df.select(decimals.compare_products(*map(col, "abcd"))).collect()
    ]
    assert actual == [(difference > 0) - (difference < 0) for difference in differences]


@pytest.mark.parametrize("places", [0, -2])
def test_discounts_near_rounding_ties_use_full_precision(
    spark, either_ansi_mode, places
):
    rng, cases = random.Random(3), []
    for _ in range(2000):
        amount = rng.choice([-1, 1]) * rng.choice(
            [random_magnitude_int(rng, 18), 2**63 - 1]
        )
        tie = (
            rng.randint(-2 * abs(amount), 2 * abs(amount)) // 10**-places
            + Fraction(1, 2)
        ) * 10**-places
        cases.append((amount, random_decimal_near(100 - 100 * tie / amount, rng)))
    df = spark.createDataFrame(cases, "amount bigint, discount string")
    result_df = df.select(
        numbers.apply_discount(
            col("amount"), numbers.ParsedNumber.of("discount"), places
        )
    )
    expected = [
        round(amount * (100 - Fraction(discount)) / 100, places)
        for amount, discount in cases
    ]
    assert [value for (value,) in result_df.collect()] == list(map(as_bigint, expected))


def test_order_totals_are_exact_near_rounding_ties_and_tolerance_boundaries(
    spark, either_ansi_mode
):
    rng, cases, expected = random.Random(4), [], []
    for _ in range(3000):
        quantity = random_magnitude_int(rng, 14)
        price = random_decimal_near(
            (random_magnitude_int(rng, 14) + Fraction(1, 2))
            / rng.choice([quantity] * 9 + [1]),
            rng,
        )
        computed_total = Fraction(price) * quantity
        total = random_decimal_near(
            computed_total * rng.choice([99, 100, 101, 150]) / 100, rng
        )
        parsed_total = Fraction(total) if abs(Fraction(total)) < 10**15 else None
        is_mismatch = computed_total > 0 and (
            parsed_total is None
            or abs(parsed_total - computed_total) * 100 > computed_total
        )
        cases.append((str(quantity), price, total))
        expected.append(
            [
                as_bigint(round(computed_total if is_mismatch else parsed_total or 0)),
                is_mismatch,
            ]
        )
    plan = clean_orders(
        create_cases_df(
            spark, ORDERS, ["quantity", "unit_price_vnd", "total_amount"], cases
        )
    )
    assert (
        collect_column_values(plan.rows, "total_amount", "total_amount_wrong")
        == expected
    )


def test_all_plans_parse_numbers_at_full_precision(spark):
    nearly_one = "0.99999999999999999e0"
    above_tie = "2.50000000000000001e0"
    aliases = build_alias_table(spark, {})
    fields = ["quantity", "unit_price_vnd", "total_amount"]
    orders_df = create_cases_df(
        spark,
        ORDERS,
        fields,
        [("3", "0.16666666666666666667", "junk"), (nearly_one, above_tie)],
    )
    assert collect_column_values(clean_orders(orders_df).clean(), *fields) == [
        [3, 0, 1],
        [0, 3, 0],
    ]

    fields = ["weight_kg", "stock_qty", "price_vnd"]
    products_df = create_cases_df(
        spark, PRODUCTS, fields, [("2,50500000000000001e0", nearly_one, above_tie)]
    )
    assert collect_column_values(clean_products(products_df).clean(), *fields) == [
        [2.51, 0, 3]
    ]

    cases = [
        ("2024-01-01", "300000", f"99.9998{'3' * 30}{last_digit}")
        for last_digit in "34"
    ]
    sales_plan = clean_sales(
        create_cases_df(spark, SALES, ["sale_date", "amount", "discount_pct"], cases),
        aliases,
    )
    assert collect_column_values(sales_plan.clean(), "amount_after_discount") == [
        [1],
        [0],
    ]

    cases = [("10", "100", total) for total in ("1010", f"1.01{'0' * 30}1e3")]
    purchases_df = create_cases_df(
        spark, PURCHASES, ["quantity", "unit_cost_vnd", "total_amount"], cases
    )
    assert collect_column_values(
        clean_purchases(purchases_df).clean(), "total_amount"
    ) == [[1010], [1000]]

    inventory_df = create_cases_df(spark, INVENTORY, ["stock_qty"], [(above_tie,)])
    assert collect_column_values(
        clean_inventory(inventory_df).clean(), "stock_qty"
    ) == [[3]]

    staff_df = create_cases_df(
        spark,
        EMPLOYEES,
        ["birth_year", "age"],
        [("1990." + "9" * 20, "17." + "9" * 20)],
    )
    assert collect_column_values(
        repair_records(staff_df, aliases, []).rows, "birth_year", "age"
    ) == [[1990, 34]]
