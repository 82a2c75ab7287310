"""Test column functions against Python's decimal, date, CSV and JSON parsers. All contact details are synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from scrubline.functions import contacts, names, numbers, text
from scrubline.functions.dates import DateFormats
from scrubline.functions.exact import ExactNumber
from scrubline.labels import UNKNOWN
from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules.contacts import unpack_address
from scrubline.sources.tables import ORDERS, ROW_NUMBER_COL
from tests.support import apply_column_function, create_raw_df, settings, collect_tuples

VALID_NUMBERS = [
    "0",
    "-0",
    "-0.0",
    "+7",
    "12.",
    ".5",
    "1.20000E+02",
    " -3e-2\t",
    "0e999",
    "999999999999999.5",
    "007",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1,250",
    "12d",
    "10%",
    "NaN",
    "Infinity",
    "1e15",
    str(-(10**15)),
    "1e999",
    ".",
    "1e",
    "٣",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_strict(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for function, python_type in [
            (numbers.to_double, float),
            (numbers.to_decimal, Decimal),
        ]:
            expected = [python_type(value.strip()) for value in VALID_NUMBERS] + [
                None
            ] * len(INVALID_NUMBERS)
            assert (
                apply_column_function(spark, function, VALID_NUMBERS + INVALID_NUMBERS)
                == expected
            )


def test_magnitude_limit_applies_to_unrounded_input(spark):
    values = [
        "999999999999999.99",
        "-9.9999999999999999e14",
        "999999999999999." + "9" * 30,
        "1000000000000000.01",
    ]
    assert apply_column_function(spark, numbers.to_double, values) == [
        1e15,
        -1e15,
        1e15,
        None,
    ]
    assert [
        number is None
        for number in apply_column_function(spark, numbers.to_decimal, values)
    ] == [False, False, False, True]


def test_digits_beyond_16_decimal_places_affect_rounding(spark):
    values = [
        "0.5" + "0" * 30 + "1",
        "1.4" + "9" * 30,
        "2.5" + "0" * 30,
        "-2.5" + "0" * 15 + "3",
    ]
    assert apply_column_function(
        spark, lambda c: numbers.round_half_even(numbers.to_decimal(c)), values
    ) == [1, 1, 2, -3]


def test_exact_sums_match_fraction_arithmetic(spark):
    rng = random.Random(1)
    values = [
        0.1,
        0.2,
        -0.3,
        1 / 3,
        0.5,
        -1.0,
        1e15,
        -1e15,
        999999999999999.5,
        4e-13,
        1.2345678901234567e-7,
        2.5,
    ]
    groups = [rng.choices(values, k=rng.randint(1, 6)) for _ in range(500)]
    groups += [[0.5, 1e-300], [1.0, -1e-40], [-1e-300], [0.1, -0.1, 3e-30]]
    df = spark.createDataFrame(
        [(n, value) for n, group in enumerate(groups) for value in group],
        "n int, x double",
    )
    total = ExactNumber.named("total")
    sums_df = df.groupBy("n").agg(*ExactNumber.of("x").summed().columns("total"))
    actual_df = sums_df.selectExpr(
        "n",
        total.double,
        f"bigint(bround({total.roundable}))",
        f"bigint({total.roundable})",
    )
    exact_sums = [sum(Fraction(repr(value)) for value in group) for group in groups]
    assert collect_tuples(actual_df) == [
        (n, pytest.approx(float(x), rel=1e-15, abs=0), round(x), int(x))
        for n, x in enumerate(exact_sums)
    ]


def test_first_letters_use_unicode_uppercase_not_titlecase(spark):
    for function in (text.title_case, names.company_name):
        assert apply_column_function(spark, function, ["ǆon ßa"]) == ["Ǆon SSa"]


def test_address_parsing_preserves_numeric_literals(spark):
    streets = [
        "12345678901234567890.123",
        "1e400",
        "-0.10",
        '[1.0,{"a 2.0":2E3}]',
        "01",
        "1.",
        "1 2",
    ]
    addresses = [
        f'{{"note": "7\\" 1.50,", "street": {street} }}' for street in streets
    ] + ['{"street": "1.0", 2: 3}']
    raw_df = create_raw_df(
        spark, ORDERS, *({"shipping_address": address} for address in addresses)
    )
    parsed_df = (
        CleaningPlan.of(ORDERS, raw_df).apply(unpack_address, "shipping_address").rows
    )
    assert [
        street for _, street in collect_tuples(parsed_df, ROW_NUMBER_COL, "addr_street")
    ] == streets[:4] + [UNKNOWN] * 4


def test_expression_tree_does_not_grow_with_domain_count(spark):
    domains = [f"host{n}.example" for n in range(5000)]
    assert apply_column_function(
        spark, lambda c: contacts.extract_local_part(c, domains), ["anHOST4999.example"]
    ) == ["an"]
    multi_domain_expr, single_domain_expr = (
        str(contacts.extract_local_part("cell", subset))
        for subset in (domains, domains[:1])
    )
    assert multi_domain_expr.count("(") == single_domain_expr.count("(")


def test_negative_zero_is_normalized_and_tiny_decimals_keep_sign(spark):
    assert (
        list(
            map(
                str,
                apply_column_function(
                    spark, numbers.to_double, ["-0", "-0.0", "-1e-999"]
                ),
            )
        )
        == ["0.0"] * 3
    )
    tiny_decimals = apply_column_function(
        spark, numbers.to_decimal, ["-1e-30", "1e-30", "1e-99999999"]
    )
    assert tiny_decimals[0] < 0 < tiny_decimals[1] == tiny_decimals[2]


def test_rounding_uses_exact_decimal_input(spark):
    values = ["0.5", "1.5", "2.5", "-2.5", "2.5000000000000001", "3.4999999999999999"]
    assert apply_column_function(
        spark, lambda c: numbers.round_half_even(numbers.to_decimal(c)), values
    ) == [0, 2, 2, -2, 3, 3]
    assert apply_column_function(
        spark, lambda c: numbers.round_half_up(numbers.to_decimal(c)), values
    ) == [1, 2, 3, -2, 3, 3]


@pytest.mark.parametrize("places", [0, -2])
def test_discounts_are_exact(spark, places):
    amounts = [0, 1, 3, 9, 950, 2850, 3000, -2850, 999999999999999, 2**63 - 1]
    discounts = [
        "0",
        "5",
        "7.5",
        "50",
        "16.666666666666668",
        "33.3333333333333333",
        "100",
        "150",
        "-5",
        "9e14",
    ]
    cases = list(itertools.product(amounts, discounts))
    df = spark.createDataFrame(cases, "amount bigint, discount string")
    actual_df = df.select(
        numbers.apply_discount(
            col("amount"), numbers.ParsedNumber.of("discount"), places
        )
    )
    exact_amounts = [
        round(amount * (100 - Fraction(discount)) / 100, places)
        for amount, discount in cases
    ]
    assert [row[0] for row in actual_df.collect()] == [
        value if abs(value) < 2**63 else None for value in exact_amounts
    ]


def test_ratio_rounding_uses_exact_quotient(spark):
    cases = [
        *itertools.product(range(60), [1, 3, 8, 40, 200]),
        (10**18 + 1, 4 * 10**18),
        (3 * 10**18 - 1, 4 * 10**18),
    ]
    ratio_sql = numbers.rounded_ratio_sql("a", "b", 1)
    actual_df = spark.createDataFrame(
        [*cases, (1, 0)], "a bigint, b bigint"
    ).selectExpr(ratio_sql)
    assert [row[0] for row in actual_df.collect()] == [
        *(float(round(Fraction(a, b), 1)) for a, b in cases),
        None,
    ]


def test_numbers_are_formatted_without_scientific_notation(spark):
    values = ["25", "-2.5", "1e14", "1e-7", None]
    formatted = apply_column_function(
        spark, lambda c: expr(numbers.format_number_sql(f"double({c})")), values
    )
    assert formatted == ["25", "-2.5", "100000000000000", "0.0000001", None]


def date_or_none(year: int, month: int, day: int) -> datetime.date | None:
    try:
        return datetime.date(year, month, day) if 1678 <= year <= 2261 else None
    except ValueError:
        return None


@pytest.mark.parametrize(
    "layouts",
    [
        DateFormats(),
        DateFormats(month_first=False),
        DateFormats(True, True, "/"),
        DateFormats(True, True, ""),
    ],
)
def test_parses_all_day_month_combinations_in_each_format(spark, layouts):
    parts = [*map(str, range(33)), *(f"0{n}" for n in range(10))]
    years = ["2024", "2023", "1677", "2261", "00", "50", "51"]
    cases = list(itertools.product(parts, parts, years, "/-"))

    def get_expected_date(
        first: str, second: str, year: str, separator: str
    ) -> datetime.date | None:
        if layouts.padded and len(first + second) < 4:
            return None
        if len(year) == 2:
            century = 1900 if int(year) > 50 else 2000
            allows_short_year = separator in layouts.short_year_separators
            return (
                date_or_none(century + int(year), int(second), int(first))
                if allows_short_year
                else None
            )
        month_first_date = (
            date_or_none(int(year), int(first), int(second))
            if layouts.month_first
            else None
        )
        return date_or_none(int(year), int(second), int(first)) or month_first_date

    values = [separator.join(parts) for *parts, separator in cases]
    assert apply_column_function(spark, layouts.parse, values) == [
        get_expected_date(*case) for case in cases
    ]


def test_iso_parsing_requires_exact_format_and_valid_date(spark):
    values = [
        " 2024-02-29\n",
        "2024-02-29",
        "2023-02-29",
        "2024-2-3",
        "2262-01-01",
        "2024-03-08 00:00:00",
        "2024",
        None,
    ]
    assert (
        apply_column_function(spark, DateFormats().parse, values)
        == [datetime.date(2024, 2, 29)] * 2 + [None] * 6
    )


def test_trim_to_null_and_is_blank_use_same_whitespace_chars(spark):
    candidates = [chr(code) for code in range(1, 0x3100)]
    whitespace_mask = [character in text.WHITESPACE_CHARS for character in candidates]
    assert apply_column_function(spark, text.is_blank, candidates) == whitespace_mask
    assert [
        value is None
        for value in apply_column_function(spark, text.trim_to_null, candidates)
    ] == whitespace_mask


def test_title_case_and_accent_folding(spark):
    assert apply_column_function(
        spark, text.title_case, [" ĐẶNG  thị\tý ", "anne-marie o'NEIL", " "]
    ) == [
        "Đặng Thị Ý",
        "Anne-marie O'neil",
        None,
    ]
    assert len(set(text.ACCENTED_CHARS)) == 67
    assert apply_column_function(
        spark, text.fold_accents, [text.ACCENTED_CHARS.upper(), "e\u0301ñ"]
    ) == [text.UNACCENTED_CHARS, "e\u0301ñ"]


def test_quoted_text_round_trips_through_sql(spark):
    unescaped_text = "it's a \\d \\' \"x\""
    assert (
        spark.range(1).selectExpr(text.quoted(unescaped_text)).first()[0]
        == unescaped_text
    )


def test_company_name_normalization(spark):
    values = ["cty  tnhh GỐM sứ", "NCC abc-xd Nhanh", "Công ty CP", None]
    assert apply_column_function(spark, names.company_name, values) == [
        "Công Ty TNHH Gốm Sứ",
        "Nhà Cung Cấp Abc-xd Nhanh",
        "Công Ty CP",
        "Không Xác Định",
    ]
    match_keys = apply_column_function(
        spark, lambda c: names.match_form(names.company_name(c)), values
    )
    assert match_keys == ["gom su", "cung cap abc xd nh", "", "khong xac dinh"]


def test_phone_normalization_is_idempotent(spark):
    values = [
        "+84 900.000-001",
        "84900000001",
        "900000001",
        "849000001",
        "100000001",
        "+8490",
        " - ",
        None,
    ]
    normalized = apply_column_function(spark, contacts.national_phone, values)
    assert normalized == ["0900000001"] * 3 + [
        "0849000001",
        "100000001",
        "+8490",
        "",
        None,
    ]
    assert (
        apply_column_function(spark, contacts.national_phone, normalized) == normalized
    )
    assert (
        apply_column_function(spark, contacts.is_valid_phone, normalized)
        == [True] * 4 + [False] * 4
    )


def test_email_domains_are_matched_in_priority_order(spark):
    values = [
        "anBIGpost.example",
        "bigpost.example",
        "post.example",
        "İpost.example",
        "a@b@c",
        "apostxexample",
    ]
    local_parts = apply_column_function(
        spark,
        lambda c: contacts.extract_local_part(c, ["bigpost.example", "post.example"]),
        values,
    )
    assert local_parts == ["an", "big", None, "İ", "a", None]
