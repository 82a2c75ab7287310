"""Tests for the differences between the spreadsheet rules and the main jobs, using synthetic rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from scrubline.cli import main
from scrubline.sources.tables import (
    CUSTOMERS,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
)
from tests.support import write_tables

CONTACT_FIELDS = {"email": "a@post.example", "phone": "0900000001"}
TOTAL_FIELDS = {
    "quantity": "2",
    "total_amount": "200.0",
    "currency": "VND",
    "order_date": "02/01/2024",
}

# One baseline record per table for which both rule sets produce the same output.
DEFAULT_RECORDS = {
    SALES: {
        "sale_date": "02/01/2024",
        "amount": "200000",
        "quantity": "1.0",
        "discount_pct": "0",
    },
    CUSTOMERS: {**CONTACT_FIELDS, "registration_date": "2/1/2024"},
    PRODUCTS: {"price_vnd": "5", "stock_qty": "5", "weight_kg": "1,5"},
    ORDERS: {
        **TOTAL_FIELDS,
        "customer_id": "K0",
        "product_id": "K0",
        "unit_price_vnd": "100",
        "shipping_address": "{}",
    },
    SUPPLIERS: {
        **CONTACT_FIELDS,
        "supplier_name": "cty",
        "payment_terms": "COD",
        "is_active": "false",
    },
    INVENTORY: {
        "stock_qty": "0",
        "reorder_point": "0",
        "max_stock": "9",
        "unit_cost_vnd": "5",
        "supplier_id": "K0",
    },
    PURCHASES: {
        **TOTAL_FIELDS,
        "supplier_id": "K0",
        "item_id": "K0",
        "unit_cost_vnd": "100",
    },
    MOVEMENTS: {
        "item_id": "K0",
        "movement_type": "out",
        "quantity": "1",
        "movement_date": "2024-01-02",
    },
}

# Each case lists field overrides, then the expected differences as (kind, field, main value, spreadsheet value).
CASES = {
    SALES: [
        (
            {"order_id": "K0", "product": "other"},
            ("row", "order_id", "kept", "dropped"),
        ),
        ({"sale_date": "1999-12-31"}, ("row", "order_id", "kept", "dropped")),
        (
            {"amount": "200001", "discount_pct": "50"},
            ("cell", "amount_after_discount", "100000", "100001"),
        ),
        ({"amount": None}, ("cell", "amount_after_discount", None, "0")),
        (
            {"discount_pct": "10%"},
            ("cell", "discount_pct", "0", "10%"),
            ("cell", "amount_after_discount", "200000", "180000"),
        ),
    ],
    CUSTOMERS: [
        ({"email": None}, ("flag", "email", "EMAIL_INVALID", None)),
        (
            {"registration_date": "2/1/24"},
            ("cell", "registration_date", "2024-01-02", "2/1/24"),
        ),
    ],
    PRODUCTS: [
        ({"weight_kg": None}, ("flag", "weight_kg", None, "WEIGHT_UNPARSEABLE")),
        (
            {"weight_kg": "2 kg"},
            ("cell", "weight_kg", None, "2"),
            ("flag", "weight_kg", "WEIGHT_UNPARSEABLE", None),
        ),
        ({"stock_qty": "many"}, ("cell", "stock_qty", "0", "many")),
    ],
    ORDERS: [
        ({"unit_price_vnd": "-3"}, ("cell", "unit_price_vnd", "-3", "0")),
        ({"currency": "EUR"}, ("flag", "currency", "CURRENCY_UNKNOWN", None)),
        (
            {"shipping_address": None},
            ("flag", "shipping_address", "ADDRESS_MISSING", None),
        ),
        (
            {"shipping_address": '{"city": ""}'},
            ("cell", "addr_city", None, "Không xác định"),
        ),
    ],
    SUPPLIERS: [
        ({"is_active": "maybe"}, ("flag", "is_active", None, "IS_ACTIVE_UNKNOWN")),
        ({"is_active": "1.0"}, ("cell", "is_active", "Không hoạt động", "Hoạt động")),
        (
            {"supplier_name": "Thép Sao Mai"},
            ("flag", "supplier_name", "FUZZY_DUPLICATE", None),
        ),
        (
            {"supplier_name": "Thép Sao Maii"},
            ("flag", "supplier_name", "FUZZY_DUPLICATE", None),
        ),
        ({"supplier_name": "Hoa Sen"},),
        ({"supplier_name": "cty hoa sen"},),
    ],
    INVENTORY: [
        (
            {"max_stock": "0"},
            ("flag", "reorder_point × max_stock", "REORDER_GT_MAX", None),
        ),
        (
            {"unit_cost_vnd": "?"},
            ("cell", "unit_cost_vnd", "0", "?"),
            ("flag", "unit_cost_vnd", "COST_ZERO", None),
        ),
        ({"last_updated": "02/22/2024"}, ("cell", "last_updated", None, "2024-02-22")),
    ],
    PURCHASES: [
        (
            {"unit_cost_vnd": "2.5"},
            ("cell", "unit_cost_vnd", "2", "3"),
            ("cell", "total_amount", "4", "5"),
        ),
    ],
    MOVEMENTS: [
        (
            {"item_id": "K0 "},
            ("cell", "item_id", "K0 ", "K0"),
            ("flag", "item_id", "ORPHAN_MOVEMENT", None),
        ),
        ({"item_id": "K1"}, ("flag", "running_balance", "NEGATIVE_BALANCE", None)),
        ({"item_id": "K1", "movement_type": "in", "movement_date": None},),
        ({"item_id": "K2", "movement_type": "in", "reference_po": "missing"},),
    ],
}


def test_foreign_key_checks_are_skipped_for_empty_reference_tables(spark, tmp_path):
    movement = {"item_id": "nowhere", "movement_type": "in", "reference_po": "nothing"}
    source = write_tables(
        tmp_path / "raw", {MOVEMENTS: [movement], INVENTORY: [], PURCHASES: []}
    )
    assert (
        main(
            [
                "spreadsheet",
                "stock_movements",
                "--source",
                source,
                "--target",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out" / "movements_clean.parquet").num_rows == 1
    assert pq.read_table(tmp_path / "out" / "supply_chain_flags.parquet").num_rows == 0
