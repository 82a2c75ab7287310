"""Example-based tests for the cleaning plans. All people, companies and contact details are fictional."""

from __future__ import annotations

from datetime import date

import pytest

from scrubline.operators.cleaning import CleaningPlan
from scrubline.plans.sales import clean_sales
from scrubline.plans.shop import clean_orders, clean_products
from scrubline.plans.staff import clean_staff
from scrubline.plans.supply_chain import (
    clean_inventory,
    clean_purchases,
    clean_suppliers,
)
from scrubline.rules import numbers
from scrubline.rules.declared import PredicateRule, UniqueRule, check_rules
from scrubline.rules.links import check_links
from scrubline.sources.dictionaries import DEFAULT_ALIASES, build_alias_table
from scrubline.sources.tables import (
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    ROW_NUMBER_COL,
    SALES,
    SUPPLIERS,
    Table,
)
from tests.support import create_raw_df, collect_tuples

DOMAINS = ["post.example"]


@pytest.fixture(scope="module")
def aliases(spark):
    return build_alias_table(spark, DEFAULT_ALIASES)


def test_clean_sales(spark, aliases):
    sale = {
        "order_id": "S1",
        "customer_id": "C",
        "region": "Hà Nội",
        "salesperson": "An",
        "discount_pct": "10",
    }
    duplicated_sale = {
        **sale,
        "sale_date": "02/22/2024",
        "amount": "4200",
        "region": " sg",
        "customer_id": None,
    }
    plan = clean_sales(
        create_raw_df(
            spark,
            SALES,
            duplicated_sale,
            duplicated_sale,
            {
                **sale,
                "sale_date": "16/03/24",
                "amount": "-500005",
                "status": "completed",
            },
            {**sale, "sale_date": "30/02/2024", "amount": "7"},
        ),
        aliases,
    )
    assert collect_tuples(
        plan.clean(),
        ROW_NUMBER_COL,
        "sale_date",
        "quarter",
        "amount",
        "amount_after_discount",
        "clean_region",
    ) == [
        (2, date(2024, 2, 22), 1, 4_200_000, 3_780_000, "Hồ Chí Minh"),
        (4, date(2024, 3, 16), 1, -500_005, -450_004, "Hà Nội"),
    ]
    assert collect_tuples(
        plan.audit_log(), ROW_NUMBER_COL, "action", "old_value", "new_value"
    ) == [
        (2, "AMOUNT_UNIT_FIXED", "4200", "4200000"),
        (2, "DATE_FORMAT_INFERRED", "02/22/2024", "2024-02-22"),
        (2, "FILLED_NULL", None, "UNKNOWN"),
        (2, "REGION_NORMALIZED", " sg", "Hồ Chí Minh"),
        (3, "DROPPED_DUPLICATE", "S1", None),
        (4, "AMOUNT_STATUS_CONFLICT", "-500005", "-500005"),
        (5, "DROPPED_ROW", "30/02/2024", "PARSE_ERROR"),
    ]


def test_clean_staff(spark, aliases):
    employee = {
        "birth_year": "1993",
        "age": "31",
        "salary_k_vnd": "900000",
        "email": "a@post.example",
        "leave_days": "3",
    }
    raw_df = create_raw_df(
        spark,
        EMPLOYEES,
        {
            **employee,
            "perf_score": "3.1",
            "age": "150",
            "email": "Vũpost.example",
            "hire_date": "01/01/2022",
        },
        {**employee, "perf_score": "3.2", "salary_k_vnd": "-1", "leave_days": "-5"},
        {**employee, "perf_score": "9", "hire_date": "1993-12-31"},
    )
    plan = clean_staff(raw_df, aliases, DOMAINS)
    assert collect_tuples(
        plan.clean(),
        ROW_NUMBER_COL,
        "age",
        "email",
        "salary_vnd",
        "perf_score",
        "leave_days",
        "tenure_years",
    ) == [
        (2, 31, "vu@post.example", 900000.0, 3.1, 3, 2.0),
        (3, 31, "a@post.example", None, 3.2, 0, None),
        (4, 31, "a@post.example", 900000.0, 3.15, 3, 30.0),
    ]
    assert collect_tuples(plan.flags(), ROW_NUMBER_COL, "flag_type", "value") == [
        (2, "AGE_RECALCULATED", "150"),
        (3, "SALARY_ISSUE", "-1"),
        (4, "HIRE_BEFORE_BIRTH", "hire=1993, born=1993"),
    ]


def test_perf_score_falls_back_to_scale_midpoint(spark, aliases):
    plan = clean_staff(
        create_raw_df(spark, EMPLOYEES, {"perf_score": "0"}), aliases, DOMAINS
    )
    assert collect_tuples(
        plan.audit_log().filter("field = 'perf_score'"), "new_value"
    ) == [("3",)]


def test_clean_products(spark):
    raw_df = create_raw_df(
        spark,
        PRODUCTS,
        {
            "price_vnd": "-0.2",
            "stock_qty": "-5",
            "weight_kg": "2,675",
            "status": " Active",
        },
        {"price_vnd": "0", "stock_qty": "3.9", "weight_kg": "nhẹ"},
    )
    plan = clean_products(raw_df)
    assert collect_tuples(
        plan.clean(), ROW_NUMBER_COL, "price_vnd", "stock_qty", "weight_kg", "status"
    ) == [
        (2, 0, 0, 2.68, "active"),
        (3, 0, 3, None, "unknown"),
    ]
    expected_flags = [
        (2, "PRICE_NEGATIVE"),
        (2, "STOCK_NEGATIVE"),
        (3, "PRICE_ZERO"),
        (3, "WEIGHT_UNPARSEABLE"),
    ]
    assert collect_tuples(plan.flags(), ROW_NUMBER_COL, "flag_type") == expected_flags


def test_clean_orders(spark):
    order = {
        "customer_id": "C",
        "product_id": "P",
        "quantity": "2",
        "unit_price_vnd": "5000",
        "currency": "VND",
    }
    usd_order = {**order, "total_amount": "0.4", "currency": "usd"}
    raw_df = create_raw_df(
        spark,
        ORDERS,
        {**usd_order, "shipping_address": '{"city": "Huế"', "discount_pct": "1.5"},
        {
            **order,
            "total_amount": "10100",
            "order_date": "26/5/2023",
            "ship_date": "2023-05-20",
            "product_id": "p",
        },
    )
    parent_tables = {
        CUSTOMERS: create_raw_df(
            spark, CUSTOMERS, {"customer_id": "C"}, {"customer_id": "C"}
        ),
        PRODUCTS: create_raw_df(spark, PRODUCTS, {"product_id": "P"}),
    }
    plan = clean_orders(raw_df).apply(check_links, parent_tables)
    assert collect_tuples(
        plan.clean(),
        ROW_NUMBER_COL,
        "total_amount",
        "currency",
        "addr_city",
        "amount_after_discount",
    ) == [
        (2, 10000, "VND", "Huế", 9800),
        (3, 10100, "VND", "Không xác định", 10100),
    ]
    assert collect_tuples(plan.flags(), ROW_NUMBER_COL, "flag_type", "value") == [
        (3, "ADDRESS_MISSING", None),
        (3, "ORPHAN_ORDER", "p"),
        (3, "SHIP_BEFORE_ORDER", "ship=2023-05-20, order=2023-05-26"),
    ]


def test_clean_inventory_with_empty_parent_table(spark):
    raw_df = create_raw_df(
        spark,
        INVENTORY,
        {
            "stock_qty": "-19",
            "reorder_point": "87",
            "max_stock": "87",
            "unit_cost_vnd": "5",
        },
        {"stock_qty": "9", "max_stock": "5", "warehouse_location": " A1"},
    )
    empty_parent_tables = {SUPPLIERS: create_raw_df(spark, SUPPLIERS)}
    plan = clean_inventory(raw_df)
    assert collect_tuples(
        plan.clean(), "stock_qty", "warehouse_location", "needs_reorder"
    ) == [
        (0, "Không xác định", "Có"),
        (9, " A1", "Không"),
    ]
    expected_flags = [
        (2, "REORDER_GT_MAX"),
        (2, "STOCK_NEGATIVE"),
        (3, "COST_ZERO"),
        (3, "STOCK_EXCEED_MAX"),
    ]
    assert (
        collect_tuples(
            plan.apply(check_links, empty_parent_tables, skip_empty=True).flags(),
            ROW_NUMBER_COL,
            "flag_type",
        )
        == expected_flags
    )
    assert (
        plan.apply(check_links, empty_parent_tables)
        .flags()
        .filter("flag_type = 'ORPHAN_ITEM'")
        .count()
        == 2
    )


def test_total_is_null_on_overflow(spark):
    raw_df = create_raw_df(
        spark,
        PURCHASES,
        {"quantity": "9e14", "unit_cost_vnd": "9e14", "total_amount": "1"},
    )
    assert collect_tuples(
        clean_purchases(raw_df).audit_log(), "action", "new_value"
    ) == [("TOTAL_RECALCULATED", None)]


def test_clean_suppliers_is_idempotent(spark):
    raw_df = create_raw_df(
        spark,
        SUPPLIERS,
        {
            "supplier_name": "cty cp sao",
            "email": "Ápost.example",
            "phone": "900000001",
            "payment_terms": "Trả ngay",
        },
    )
    first_pass = clean_suppliers(raw_df, DOMAINS)
    assert first_pass.audit_log().count() == 5
    assert clean_suppliers(first_pass.clean(), DOMAINS).audit_log().isEmpty()


def test_cleaning_plan_supports_custom_table_and_rule(spark):
    fees_table = Table(
        "fees", ("fee_id", "amount"), "fees_clean", "fee_id string, amount bigint"
    )

    def cap_amount(plan: CleaningPlan, limit: int) -> CleaningPlan:
        exceeds_limit = f"amount_read > {limit}"
        plan = plan.set(amount=f"bigint(least(amount_read, {limit}))").log(
            "CAPPED", "amount", exceeds_limit
        )
        return plan.flag("FEE_HIGH", "amount", exceeds_limit, note="Ask the branch")

    raw_df = create_raw_df(spark, fees_table, {"fee_id": "F", "amount": "120"})
    plan = (
        CleaningPlan.of(fees_table, raw_df)
        .apply(numbers.read, "amount")
        .apply(cap_amount, 100)
    )
    assert collect_tuples(plan.audit_log()) == [
        ("fees", 2, "F", "amount", "120", "100", "CAPPED")
    ]
    assert collect_tuples(plan.staged().flags()) == [
        ("fees", 2, "F", "FEE_HIGH", "amount", "120", "Ask the branch")
    ]


def test_check_rules_supports_custom_rules(spark):
    class SequenceGapRule:
        table, flag_type = "t", "NO_SUCCESSOR"

        def failures(self, df, tables):
            return df.join(df.selectExpr("id - 1 AS id"), "id", "left_anti").selectExpr(
                "row_id", "1L AS count"
            )

    tables = {
        "t": spark.createDataFrame(
            [(1, "a"), (2, "a"), (2, "a"), (4, None)], "id int, code string"
        )
    }
    rules = [
        SequenceGapRule(),
        UniqueRule("t", "SAME_CODE", ("code",)),
        PredicateRule("t", "NOT_A", "code <> 'a'"),
    ]
    expected = [
        ("t", 2, "NO_SUCCESSOR", 2),
        ("t", 2, "SAME_CODE", 2),
        ("t", 4, "NO_SUCCESSOR", 1),
    ]
    assert collect_tuples(check_rules(tables, rules)) == expected
