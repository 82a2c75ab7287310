"""Test ingestion, publishing, the work list, audit trail validation and supply risk against hand-computed results."""

from __future__ import annotations

import csv

import pytest

from scrubline.cli import main
from scrubline.reports.queries import item_supply_risk
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import (
    ALL_TABLES,
    INVENTORY,
    MOVEMENTS,
    PRODUCTS,
    PURCHASES,
    ROW_NUMBER_COL,
)
from tests.support import assert_same_rows, collect_tuples, write_tables

HEADER = ",".join(PRODUCTS.fields)


@pytest.fixture
def take_in(spark, tmp_path):
    def run_ingestion(**files: str) -> int:
        table_dir = tmp_path / "in" / f"{PRODUCTS.name}.csv"
        table_dir.mkdir(parents=True, exist_ok=True)
        for name, text in files.items():
            (table_dir / f"{name}.csv").write_bytes(text.encode())
        return main(
            [
                "intake",
                PRODUCTS.name,
                "--source",
                str(table_dir.parent),
                "--target",
                str(tmp_path / "out"),
            ]
        )

    return run_ingestion


def test_ingestion_assigns_row_numbers_and_quarantines_malformed_records(
    spark, tmp_path, take_in
):
    # The malformed records are synthetic test data.
    files = {
        "a": f'\ufeff{HEADER}\r\n\ufeffA,"x\r\n""y"""\r\n\r\nB,,,,,14,02,active\r\n',
        "b": f"extra,{','.join(reversed(PRODUCTS.fields))}\n1,,,,,, z ,C\n",
        "c": "product_id\nD\n",
        "d": f"{HEADER}\n",
    }
    assert take_in(d=f"{HEADER}\nold,,,,,,,\nold\n") == take_in(**files) == 0
    ingested = InputFolder(spark, str(tmp_path / "out"))
    assert collect_tuples(
        ingested.raw(PRODUCTS), ROW_NUMBER_COL, *PRODUCTS.fields[:2]
    ) == [(2, "\ufeffA", 'x\r\n"y"'), (4, "C", " z ")]
    assert collect_tuples(
        ingested.scan("quarantine").selectExpr(
            ROW_NUMBER_COL, "right(file, 5)", "file_row", "reason", "record"
        )
    ) == [
        (3, "a.csv", 3, "too_many_fields", "B,,,,,14,02,active"),
        (5, "c.csv", 2, "missing_column", "D"),
    ]


def test_ingestion_writes_nothing_on_unclosed_quote(tmp_path, take_in, capsys):
    # The malformed record is synthetic test data.
    assert take_in(a=f'{HEADER}\nA\nB,"open\nC\n') == 1
    assert "a.csv, row 3" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_audit_trail_check_validates_persisted_output(spark, tmp_path):
    product = {
        "product_id": "P",
        "category": "tea",
        "price_vnd": "120.0",
        "stock_qty": "-1",
        "status": "active",
    }
    source = write_tables(tmp_path / "in", {PRODUCTS: [product]})
    clean_dir = tmp_path / "clean"
    reports_dir = tmp_path / "out"
    assert (
        main(["clean", PRODUCTS.name, "--source", source, "--target", str(clean_dir)])
        == 0
    )
    edited_source = write_tables(
        tmp_path / "edited",
        {PRODUCTS: [{**product, "category": "rice", "weight_kg": " "}]},
    )
    path_args = [
        "--source",
        edited_source,
        "--clean",
        str(clean_dir),
        "--target",
        str(reports_dir),
    ]
    assert main(["trail", PRODUCTS.name, *path_args, "--format", "csv"]) == 0

    def read_report(name: str) -> list[list[str]]:
        files = (reports_dir / f"{name}.csv").rglob("*.csv")
        return sorted(
            record
            for file in files
            for record in csv.reader(file.read_text().splitlines()[1:])
        )

    assert read_report("unlogged_changes") == [["2", "category", "rice", "tea"]]
    assert {
        column: counts for _, column, *counts in read_report("audit_trail_check")
    } == {
        **dict.fromkeys(PRODUCTS.fields, ["0", "0", "0", ""]),
        "category": ["1", "0", "1", "2"],
        "stock_qty": ["1", "1", "0", ""],
    }


def test_item_supply_risk(spark, tmp_path):
    def make_purchase(
        supplier_id: str | None,
        amount: str,
        expected_date: str,
        status: str | None = None,
    ) -> dict:
        pricing = {
            "quantity": "1",
            "unit_cost_vnd": amount,
            "total_amount": amount,
            "currency": "VND",
        }
        dates = {"order_date": "2024-01-01", "expected_date": expected_date}
        return {
            "item_id": "A",
            "supplier_id": supplier_id,
            "status": status,
            **pricing,
            **dates,
        }

    tables = {
        INVENTORY: [
            {"item_id": item, "reorder_point": reorder_point}
            for item, reorder_point in zip(["A", "A", "B", None], "1833")
        ],
        PURCHASES: [
            make_purchase("T", "100", "2024-01-11"),
            make_purchase("S", "100", "2024-01-31"),
            make_purchase(None, "200", "2024-12-01"),
            make_purchase("U", "900", "2024-01-02", "cancelled"),
        ],
        MOVEMENTS: [
            {
                "item_id": "A",
                "movement_type": movement_type,
                "quantity": "183",
                "movement_date": movement_date,
            }
            for movement_type, movement_date in [
                ("out", "2024-12-31"),
                ("out", "2023-12-31"),
                ("in", "2024-05-05"),
                ("out", None),
            ]
        ],
    }
    assert_same_rows(
        collect_tuples(
            item_supply_risk(spark, write_tables(tmp_path, tables)).drop("category")
        ),
        [
            ("A", 8, 20.0, 50.0, 0.5, 16.0, 2, "S", 25.0),
            ("B", 3, None, None, 0.0, None, 0, None, None),
        ],
    )
