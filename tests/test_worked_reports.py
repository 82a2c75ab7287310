"""Tests for reports on a small dataset against hand-calculated results. All names and contacts are synthetic.

The dataset includes exact duplicates, master IDs with two conflicting rows, null and orphan keys, and ties.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from scrubline.cli import get_named_queries
from scrubline.sources.tables import (
    ALL_TABLES,
    CUSTOMERS,
    INVENTORY,
    MOVEMENTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
)
from tests.support import assert_same_rows, collect_tuples, write_tables


def records(fields: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated field names. Row numbers start at 2 once loaded."""
    return [dict(zip(fields.split(), row)) for row in rows]


INPUT_TABLES = {
    SUPPLIERS: records(
        "supplier_id supplier_name city payment_terms is_active",
        ("S1", "sao mai do", "Old Town", "cash", "1"),
        ("S1", "cty sao mai do", "Hue", "net 30", "1"),
        ("S2", "sao mai da", "Dalat", "30 days", "0"),
        ("S3", "bien xanh", None, " later ", "1"),
        (None, "sao mai do", "Hue", None, "1"),
    ),
    INVENTORY: records(
        "item_id item_name category stock_qty reorder_point max_stock unit_cost_vnd supplier_id",
        ("A", "old", "tea", "1", "5", "9", "10", "S1"),
        ("A", "jasmine", "rice", "4", "5", "20", "10", "S1"),
        ("B", "green", "tea", "8", "2", "20", "5", " s2"),
        (None, "loose", "rice", "2", "0", "20", "5", "S2"),
    ),
    PURCHASES: records(
        "po_id supplier_id item_id order_date expected_date quantity total_amount status",
        ("P1", "S1", "A", "2024-01-01", "2024-01-31", "9", "100", "pending"),
        ("P1", "S1", "A", "2024-01-01", "2024-01-11", "6", "200", " Approved"),
        ("P2", "S2", "B", "2024-02-01", "2024-02-23", "8", "250", "received"),
        ("P2", "S2", "B", "2024-02-01", "2024-02-23", "8", "250", "received"),
        ("P3", "S2", "B", "2024-02-02", None, "1", "50", "cancelled"),
        (None, None, "Z", "2024-02-03", "2024-02-01", "1", "400", None),
    ),
    MOVEMENTS: records(
        "movement_id item_id movement_type quantity movement_date reference_po",
        ("M1", "A", "in", "4", "2024-01-13", "P1"),
        ("M1", "A", "in", "4", "2024-01-13", "P1"),
        ("M2", "B", "IN", "8", "2024-02-23", "P2"),
        ("M3", "B", "return", "0.1", "soon", "P2"),
        ("M4", "A", "out", "-3", "2024-01-20", None),
        ("M5", "B", "out", "3", "2024-03-01", ""),
        ("M6", "AA", "out", "3", "soon", "P9"),
        ("M7", None, "lost", "2", "2024-03-02", None),
    ),
    SALES: records(
        "order_id sale_date amount region status discount_pct customer_id salesperson",
        ("O1", "2024-01-05", "200", "Moon", "Completed", "10", "C", "An"),
        ("O1", "2024-01-05", "200", "Moon", "Completed", "10", "C", "An"),
        ("O2", "2024-01-06", "-50", "Moon", "completed", "0", "C", "An"),
        ("O3", "2024-01-07", None, None, "completed", None, None, "An"),
        ("O4", "2024-01-08", "100000", "Moon", "pending", "0", "C", "An"),
    ),
    CUSTOMERS: records(
        "customer_id email phone",
        ("C3", "An@example.org", None),
        ("C2", "an@EXAMPLE.org", "123"),
        ("C2", None, "+84 900 000 001"),
        ("C1", "broken", "900000001"),
        ("C4", "broken", "123"),
        (None, "an@example.org", None),
    ),
}

SUPPLIER_NAME = "Công Ty Sao Mai Do"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

EXPECTED = {
    "purchase_orders_enriched": [
        (
            2,
            "P1",
            "S1",
            "A",
            JANUARY,
            "pending",
            100,
            "2024-01",
            30,
            SUPPLIER_NAME,
            "Hue",
            "NET30",
            "rice",
        ),
        (
            3,
            "P1",
            "S1",
            "A",
            JANUARY,
            "approved",
            200,
            "2024-01",
            10,
            SUPPLIER_NAME,
            "Hue",
            "NET30",
            "rice",
        ),
        (
            4,
            "P2",
            "S2",
            "B",
            FEBRUARY,
            "received",
            250,
            "2024-02",
            22,
            "Sao Mai Da",
            "Dalat",
            "NET30",
            "tea",
        ),
        (
            6,
            "P3",
            "S2",
            "B",
            date(2024, 2, 2),
            "cancelled",
            50,
            "2024-02",
            None,
            "Sao Mai Da",
            "Dalat",
            "NET30",
            "tea",
        ),
        (
            7,
            None,
            None,
            "Z",
            date(2024, 2, 3),
            None,
            400,
            "2024-02",
            -2,
            None,
            None,
            None,
            None,
        ),
    ],
    "top_supplier_cancel_rates": [
        (SUPPLIER_NAME, 1, 1, 0, 0, 0, 0.0, False),
        ("Sao Mai Da", 0, 0, 1, 1, 0, 50.0, True),
    ],
    "payment_terms_mix": [("COD", 1, 25.0), ("NET30", 2, 50.0), ("later", 1, 25.0)],
    "po_value_by_city": [("Dalat", 300, 1), ("Hue", 300, 2)],
    "consolidated_supplier_spend": [(2, "Sao Mai Do", 2, 4, 600, 60.0)],
    "monthly_po_value": [("2024-01", 300, 475.0), ("2024-02", 650, 475.0)],
    "monthly_category_po_value": [
        ("2024-01", "rice", 300),
        ("2024-01", "tea", 0),
        ("2024-02", "rice", 0),
        ("2024-02", "tea", 250),
    ],
    "po_receipt_match": [
        (
            "P1",
            "approved",
            6,
            date(2024, 1, 11),
            1,
            4.0,
            0.0,
            date(2024, 1, 13),
            2,
            "short",
        ),
        (
            "P2",
            "received",
            8,
            date(2024, 2, 23),
            1,
            8.0,
            0.1,
            date(2024, 2, 23),
            0,
            "complete",
        ),
        ("P3", "cancelled", 1, None, 0, 0.0, 0.0, None, None, "none"),
    ],
    "inventory_health_by_category": [("rice", 50, 1, 1, 0), ("tea", 50, 2, 1, 1)],
    "top_inventory_items": [
        (1, "A", "jasmine", "rice", 4, 10, 40, True),
        (2, "B", "green", "tea", 8, 5, 40, False),
        (3, "A", "old", "tea", 1, 10, 10, True),
        (4, None, "loose", "rice", 2, 5, 10, False),
    ],
    "supply_chain_recommendations": [
        ("stock_value", "rice", 50),
        ("reorder", "rice", 1),
        ("long_lead", "rice", 1),
    ],
    "reorder_list": [
        ("A", "jasmine", "rice", 4, 5, 20, "S1", SUPPLIER_NAME, True, 6, 10)
    ],
    "supplier_scorecard": [
        ("S1", 1, 0.0, 1, 0.0, 0.0, 0.0),
        ("S2", 2, 50.0, 1, 100.0, 100.0, 100.0),
    ],
    "sales_revenue_by_region": [
        ("Moon", "2024-01", 2, 199950, 179950, 1),
        ("Không xác định", "2024-01", 1, 0, 0, 0),
    ],
    "quantity_by_movement_type": [
        ("IN", 2, 12.0),
        ("OUT", 3, 9.0),
        ("RETURN", 1, 0.1),
        ("lost", 1, 2.0),
    ],
    "movement_type_category_counts": [
        *(
            (movement_type, category, 1)
            for movement_type in ("IN", "OUT")
            for category in ("rice", "tea")
        ),
        ("RETURN", "rice", 0),
        ("RETURN", "tea", 1),
    ],
    "monthly_net_flow": [
        ("2024-01", 4.0, 3.0, 1.0),
        ("2024-02", 8.0, 0.0, 8.0),
        ("2024-03", 0.0, 3.0, -3.0),
    ],
    "top_outbound_items": [
        (1, "A", 3.0, "jasmine", "rice"),
        (3, "B", 3.0, "green", "tea"),
    ],
    "return_rate_by_category": [("rice", 4.0, 0.0, 0.0), ("tea", 8.0, 0.1, 1.2)],
    "reconciliation_summary": [(3, 2, 0, 1, 0, 0, 200 / 3, 0.0, 0.0)],
    "supplier_same_name_groups": [("sao mai do", 3, 1, 2, "S1", "Sao Mai Do")],
    "supplier_fuzzy_flags": [
        ("S1", 3, SUPPLIER_NAME, 2, "S1", "Sao Mai Do", 100),
        ("S2", 4, "Sao Mai Da", 2, "S1", "Sao Mai Do", 90),
    ],
    "supplier_duplicate_clusters": [
        *(
            (row_number, supplier_id, 2, "S1", "Sao Mai Do", 3)
            for row_number, supplier_id in [(2, "S1"), (3, "S1"), (4, "S2")]
        ),
        (5, "S3", 5, "S3", "Bien Xanh", 1),
        (6, None, 6, None, "Sao Mai Do", 1),
    ],
    "customer_identity_clusters": [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        ("C4", "C4", 1),
    ],
    "orphan_census": [
        ("shop_orders", "customer_id", 0, 0),
        ("shop_orders", "product_id", 0, 0),
        ("inventory", "supplier_id", 4, 1),
        ("purchase_orders", "supplier_id", 6, 1),
        ("purchase_orders", "item_id", 6, 1),
        ("stock_movements", "item_id", 8, 2),
        ("stock_movements", "reference_po", 5, 1),
    ],
    "orphan_keys": [
        ("inventory", "supplier_id", " s2", 1, 4, "S2"),
        ("purchase_orders", "item_id", "Z", 1, 7, None),
        ("stock_movements", "item_id", "AA", 1, 8, None),
        ("stock_movements", "reference_po", "P9", 1, 8, None),
    ],
    "profile_unreadable_cells": [("stock_movements", "movement_date", "soon", 2, 5)],
    "id_conflicts": [
        ("shop_customers", "C2", "email", 2, "an@EXAMPLE.org", None),
        ("shop_customers", "C2", "phone", 2, "123", "+84 900 000 001"),
    ],
    "profile_spellings": [
        ("stock_movements", "movement_type", 1, "out", 3, "OUT"),
        ("stock_movements", "movement_type", 2, "in", 2, "IN"),
        ("stock_movements", "movement_type", 3, "IN", 1, "IN"),
        ("stock_movements", "movement_type", 4, "return", 1, "RETURN"),
        ("stock_movements", "movement_type", 5, "lost", 1, None),
    ],
    "audit_summary": [
        ("store_sales", "log", "DROPPED_DUPLICATE", 1, 1, 20.0),
        ("store_sales", "log", "AMOUNT_UNIT_FIXED", 1, 1, 20.0),
        ("store_sales", "log", "AMOUNT_STATUS_CONFLICT", 1, 1, 20.0),
        ("store_sales", "log", "REGION_NORMALIZED", 1, 1, 20.0),
        ("store_sales", "log", "FILLED_NULL", 2, 1, 20.0),
    ],
}

# These reports cover all nine tables, so filter them to the tables with expected results above.
RESULT_FILTERS = {
    "id_conflicts": "table_name IN ('shop_customers', 'stock_movements', 'store_sales')",
    "profile_spellings": "table_name = 'stock_movements'",
    "audit_summary": "table_name = 'store_sales'",
}

EXPECTED_FOR_EMPTY_INPUT = {
    "reconciliation_summary": [(0, 0, 0, 0, 0, 0, None, None, None)],
    "orphan_census": [
        (table, column, 0, 0) for table, column, _, _ in EXPECTED["orphan_census"]
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected reports concurrently, since a single small query cannot saturate the cores."""
    empty_tables = dict.fromkeys(ALL_TABLES, ())
    input_dirs = [
        write_tables(tmp_path_factory.mktemp("books"), tables)
        for tables in (empty_tables | INPUT_TABLES, empty_tables)
    ]

    def run_report(name: str) -> list[list[tuple]]:
        return [
            collect_tuples(
                get_named_queries()[name](spark, input_dir).filter(
                    RESULT_FILTERS.get(name, "true")
                )
            )
            for input_dir in input_dirs
        ]

    selected_reports = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_report, name) for name in selected_reports}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows_for_sample_and_empty_input(name, results):
    sample_input_rows, empty_input_rows = results[name].result()
    assert_same_rows(sample_input_rows, EXPECTED[name])
    assert_same_rows(empty_input_rows, EXPECTED_FOR_EMPTY_INPUT.get(name, []))
