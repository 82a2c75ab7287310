"""End-to-end CLI tests for job outputs, validation failures and resuming runs."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from scrubline.cli import main
from scrubline.jobs.audits import expectation_report, hr_flags, procurement_flags
from scrubline.jobs.queries import clean_csv_export, dedupe_by_id, supply_chain_run
from scrubline.jobs.stages import StagedRun
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import Location, scratch
from scrubline.sources.tables import (
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    SUPPLIERS,
    SUPPLY_CHAIN_TABLES,
)
from tests.support import create_arrow_table, collect_tuples, write_tables

SHOP_ROWS = {
    CUSTOMERS: [{"customer_id": "C", "full_name": "an"}] * 2,
    PRODUCTS: [{"product_id": "P", "stock_qty": "-1"}],
    ORDERS: [
        {"order_id": "O", "customer_id": "C", "product_id": "gone", "currency": "EUR"}
    ],
}
SUPPLY_ROWS = {
    SUPPLIERS: [{"supplier_id": "S", "supplier_name": "sao mai"}],
    INVENTORY: [
        {"item_id": item, "supplier_id": "S", "stock_qty": "1", "reorder_point": "5"}
        for item in "BA"
    ],
    PURCHASES: [
        {
            "po_id": "P",
            "supplier_id": "S",
            "item_id": "A",
            "total_amount": "70",
            "currency": "VND",
        }
    ],
    MOVEMENTS: [
        {
            "movement_id": "M",
            "item_id": "A",
            "movement_type": "in",
            "quantity": "3",
            "reference_po": "P",
        }
    ],
}


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def read_output_column(output_dir: Path, table_name: str, column: str) -> list:
    return pq.read_table(output_dir / f"{table_name}.parquet")[column].to_pylist()


def test_shop_job_from_csv_writes_five_outputs_and_is_idempotent(spark, tmp_path):
    source = tmp_path / "raw"
    target = tmp_path / "out"
    source.mkdir()
    for table, records in SHOP_ROWS.items():
        pyarrow.csv.write_csv(
            create_arrow_table(table, records).select(table.fields),
            source / f"{table.name}.csv",
        )
    source_snapshot = snapshot_files(source)

    assert (
        main(["clean", "shop", "--source", str(source), "--target", str(target)]) == 0
    )
    logged_tables = sorted(
        read_output_column(target, "ecommerce_audit_log", "table_name")
    )
    assert (
        main(["clean", "shop_orders", "--source", str(source), "--target", str(target)])
        == 0
    )

    expected_outputs = {
        "customers_clean",
        "products_clean",
        "orders_clean",
        "ecommerce_audit_log",
        "ecommerce_flags",
    }
    assert {path.stem for path in target.glob("*.parquet")} == expected_outputs
    assert (
        sorted(read_output_column(target, "ecommerce_audit_log", "table_name"))
        == logged_tables
        and len(set(logged_tables)) == 3
    )
    assert snapshot_files(source) == source_snapshot

    customers_report, orders_report = (
        json.loads((target / "_reports" / f"{t.name}.json").read_text())
        for t in (CUSTOMERS, ORDERS)
    )
    assert customers_report["before_cleaning"]["repeated_rows"] == 1
    assert customers_report["before_cleaning"]["null_cells"]["city"] == 2
    assert (
        customers_report["log_entries"]["DROPPED_DUPLICATE"]
        == orders_report["flags"]["ORPHAN_ORDER"]
        == 1
    )
    assert orders_report["before_cleaning"]["orphan_rows"] == {
        "customer_id": 0,
        "product_id": 1,
    }
    assert [
        check["column_name"]
        for check in orders_report["validation"]
        if not check["passed"]
    ] == ["currency"]


def test_strict_mode_writes_nothing_on_validation_failure(spark, tmp_path, capsys):
    source = write_tables(tmp_path / "raw", SHOP_ROWS)
    assert (
        main(
            [
                "clean",
                "shop",
                "--strict",
                "--source",
                source,
                "--target",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "shop_orders.currency allowed (1 rows)" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_staged_run_enforces_dependencies_resumes_and_feeds_analysis(
    spark, tmp_path, capsys
):
    source = write_tables(tmp_path / "raw", SUPPLY_ROWS)
    target = tmp_path / "clean"
    stages_args = [
        "stages",
        "--source",
        source,
        "--target",
        str(target),
        "--format",
        "csv",
    ]
    analyze_args = [
        "analyze",
        "--source",
        str(target),
        "--target",
        str(tmp_path / "reports"),
    ]

    assert main([*stages_args, "--stage", "3"]) == 1
    assert "has to wait for supplier_master, inventory" in capsys.readouterr().err
    assert main([*stages_args, "--stage", "1"]) == 0
    assert main(analyze_args) == 1
    assert (
        "inventory_clean, purchase_orders_clean, movements_clean"
        in capsys.readouterr().err
    )

    first_stage_snapshot = snapshot_files(target / "suppliers_clean.csv")
    assert main(stages_args) == 0
    assert snapshot_files(target / "suppliers_clean.csv") == first_stage_snapshot
    reconciliation_lines = [
        line
        for file in sorted((target / "inventory_reconciliation.csv").glob("*.csv"))
        for line in file.open()
    ]
    assert [
        line[0] for line in reconciliation_lines if not line.startswith("item_id")
    ] == ["A", "B"]

    assert main(analyze_args) == 0
    assert read_output_column(
        tmp_path / "reports", "supply_chain_headline", "reorder_items"
    ) == [2]
    assert read_output_column(tmp_path / "reports", "top_suppliers", "po_value") == [70]

    run = StagedRun(InputFolder(spark, source), OutputFolder(spark, str(target), "csv"))
    run.run_stage(PURCHASES)
    assert [run.is_finished(table) for table in SUPPLY_CHAIN_TABLES] == [
        True,
        True,
        True,
        False,
    ]


def test_dedupe_by_id_logs_every_dropped_row(spark, tmp_path):
    records = [
        {"movement_id": "M", "notes": "first"},
        {"movement_id": "M"},
        {},
        {"notes": "?"},
        {"movement_id": "m"},
    ]
    deduplicated_df = dedupe_by_id(
        spark,
        write_tables(tmp_path / "raw", {MOVEMENTS: records}),
        str(tmp_path / "out"),
    )
    assert collect_tuples(deduplicated_df, "row_original", "notes", "dropped_rows") == [
        (2, "first", 1),
        (4, None, 1),
        (6, None, 0),
    ]
    assert sorted(
        read_output_column(
            tmp_path / "out", "stock_movements_by_id_log", "row_original"
        )
    ) == [3, 5]


def test_cli_lists_and_runs_named_queries(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_suppliers: The ten suppliers" in capsys.readouterr().out
    assert (
        main(
            ["query", "top_suppliers", "--source", write_tables(tmp_path, SUPPLY_ROWS)]
        )
        == 0
    )
    assert "Sao Mai" in capsys.readouterr().out


def test_job_with_target_leaves_no_scratch_files(spark, tmp_path):
    scratch_root = Location(spark, scratch(spark, "test").uri.rpartition("/")[0])
    initial_entries = scratch_root.names()
    counts_df = supply_chain_run(
        spark, write_tables(tmp_path / "raw", SUPPLY_ROWS), str(tmp_path / "out")
    )
    assert scratch_root.names() == initial_entries and collect_tuples(
        counts_df, "raw_rows"
    ) == [(1,), (1,), (1,), (2,)]


def test_csv_export_preserves_source_row_order(spark, tmp_path, as_if_large):
    source = write_tables(
        tmp_path / "raw", {PURCHASES: [{"po_id": f"P{n}"} for n in range(200)]}
    )
    clean_csv_export(spark, source, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "purchase_orders_clean.csv").glob("*.csv"))
    row_numbers = [
        row_number
        for file in files
        for row_number in pyarrow.csv.read_csv(file)["row_original"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(2, 202))


def test_flag_notes_include_reason(spark, tmp_path):
    employees = [{"salary_k_vnd": salary} for salary in ("-1", "", "2e7")]
    suppliers = [
        {"supplier_id": key, "supplier_name": f"sao mai {suffix}"}
        for key, suffix in [("A", "do"), ("B", "da")]
    ]
    source = write_tables(
        tmp_path, {**SUPPLY_ROWS, EMPLOYEES: employees, SUPPLIERS: suppliers}
    )
    notes = collect_tuples(
        hr_flags(spark, source).filter("flag_type = 'SALARY_ISSUE'"),
        "row_original",
        "note",
    )
    assert all(
        reason in note
        for reason, (_, note) in zip(
            ["below zero", "missing", "above"], notes, strict=True
        )
    )
    duplicates_df = procurement_flags(spark, source).filter(
        "flag_type = 'FUZZY_DUPLICATE' AND row_id = 'B'"
    )
    assert collect_tuples(duplicates_df, "note") == [
        ("Possibly the same firm as A, Sao Mai Do (similarity 90)",)
    ]
