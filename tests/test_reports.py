"""Test report edge cases that the sample data does not cover."""

from __future__ import annotations

from datetime import date, timedelta

from scrubline.reports import inventory, procurement, staff
from tests.support import collect_tuples

START_DATE = date(2024, 1, 1)


def purchases(spark, lead_days):
    records = [
        ("I", START_DATE, START_DATE + timedelta(days), None) for days in lead_days
    ]
    return spark.createDataFrame(
        records, "item_id string, order_date date, expected_date date, status string"
    )


def test_lead_time_reports_handle_single_value_and_no_valid_values(spark):
    bins = collect_tuples(
        procurement.build_lead_time_histogram(purchases(spark, [7, 7, 0, 60]))
    )
    assert (bins[0][1], bins[-1][2]) == (6.5, 7.5)
    assert [count for *_, count in bins] == [0] * 10 + [2] + [0] * 9
    assert procurement.build_lead_time_histogram(purchases(spark, [60])).isEmpty()
    assert collect_tuples(procurement.summarize_lead_times(purchases(spark, []))) == [
        (0, None, None, None)
    ]


def test_standard_deviation_rounds_half_to_even(spark):
    items_df = spark.createDataFrame(
        [(1, "I", "c")], "row_original bigint, item_id string, category string"
    )
    assert collect_tuples(
        procurement.summarize_lead_times_by_category(
            purchases(spark, [5] * 15 + [6]), items_df
        )
    ) == [("c", 16, 5.1, 0.2)]


def test_needs_reorder_parses_spreadsheet_boolean_variants(spark):
    raw_values = ["Có", " Co", "True", "1", "Không", "Khong", "0", "?", None]
    schema = "needs_reorder string, stock_qty bigint, unit_cost_vnd bigint"
    df = spark.createDataFrame([(value, None, 1) for value in raw_values], schema)
    assert (
        collect_tuples(inventory.with_stock_value(df), "needs_reorder", "stock_value")
        == [(False, 0)] * 5 + [(True, 0)] * 4
    )


def test_salary_equal_to_upper_iqr_fence_is_not_an_outlier(spark):
    salaries = [0.1, 0.1, 0.2, 0.3, 0.6]
    records = [(n, "E", None, salary) for n, salary in enumerate(salaries)]
    df = spark.createDataFrame(
        records,
        "row_original long, emp_id string, department string, salary_vnd double",
    )
    assert (
        collect_tuples(staff.flag_salary_outliers(df), "upper_fence", "is_outlier")
        == [(0.6, False)] * 5
    )


def test_iqr_fences_equal_salary_for_single_row_group(spark):
    schema = "row_original long, emp_id string, department string, salary_vnd double"
    result_df = staff.flag_salary_outliers(
        spark.createDataFrame([(1, "E", "d", 1000.123456789)], schema)
    )
    assert collect_tuples(result_df, "lower_fence", "upper_fence", "is_outlier") == [
        (1000.123456789, 1000.123456789, False)
    ]
