"""Tests for tables that are updated from incremental batches."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from scrubline.cli import main
from scrubline.incremental.purchases import LatestPurchases
from scrubline.sources.storage import Location
from scrubline.sources.tables import INVENTORY, MOVEMENTS, PURCHASES, ROW_NUMBER_COL
from tests.support import create_raw_df, collect_tuples, write_tables


def test_upsert_is_idempotent_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    pending = {"po_id": "P", "status": "Pending", "notes": "call"}
    approved = {"po_id": "P", "status": "approved"}
    first_batch_df = create_raw_df(
        spark,
        PURCHASES,
        {**pending, ROW_NUMBER_COL: 1},
        {"notes": "no id", ROW_NUMBER_COL: 2},
    )
    second_batch_df = create_raw_df(
        spark,
        PURCHASES,
        {**approved, ROW_NUMBER_COL: 3},
        {**pending, ROW_NUMBER_COL: 4},
        {"po_id": "Q", ROW_NUMBER_COL: 5},
    )
    table = LatestPurchases(spark, str(tmp_path))
    assert table.apply("monday", first_batch_df) and not table.apply(
        "monday", first_batch_df
    )

    def fail_commit(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "commit_json", fail_commit)
        table.apply("tuesday", second_batch_df)
    assert collect_tuples(table.orders(), "status", "versions") == [("pending", 1)]

    table = LatestPurchases(spark, str(tmp_path))
    assert table.apply("tuesday", second_batch_df) and table.apply(
        "monday again", first_batch_df
    )
    assert collect_tuples(
        table.orders(), ROW_NUMBER_COL, "status", "notes", "versions"
    ) == [(3, "approved", None, 2), (5, None, None, 1)]
    assert collect_tuples(table.quarantine(), ROW_NUMBER_COL) == [(2,)]


def test_later_batch_takes_precedence_when_row_numbers_restart(spark, tmp_path):
    table = LatestPurchases(spark, str(tmp_path))
    table.apply(
        "monday",
        create_raw_df(
            spark, PURCHASES, {"po_id": "P", "status": "pending", ROW_NUMBER_COL: 50}
        ),
    )
    table.apply(
        "tuesday",
        create_raw_df(
            spark, PURCHASES, {"po_id": "P", "status": "received", ROW_NUMBER_COL: 2}
        ),
    )
    assert collect_tuples(table.orders(), "status", "versions") == [("received", 2)]


def test_late_arriving_movement_recomputes_only_affected_item(spark, tmp_path):
    def merge_batch(batch_id: str, *movement_rows: tuple[str, str, str]) -> None:
        movements = [
            {
                "item_id": item,
                "movement_type": "adj",
                "quantity": quantity,
                "movement_date": movement_date,
            }
            for item, quantity, movement_date in movement_rows
        ]
        inventory = [{"item_id": item, "stock_qty": "10"} for item in "AB"]
        source = write_tables(
            tmp_path / batch_id,
            {MOVEMENTS: movements, INVENTORY: inventory, PURCHASES: []},
        )
        path_args = ["--source", source, "--target", str(tmp_path / "out")]
        assert main(["merge", "balances", "--delivery", batch_id, *path_args]) == 0

    merge_batch(
        "first",
        ("A", "5", "2024-01-01"),
        ("A", "1", "2024-03-01"),
        ("B", "2", "2024-01-01"),
    )
    merge_batch(
        "late", ("A", "4", "2024-02-01"), ("A", "-2", ""), ("B", "2", "2024-01-01")
    )
    recomputed_rows = pq.read_table(tmp_path / "out" / "days" / "step=1").to_pylist()
    assert {
        (row["item_id"], row["movement_date"], row["closing_balance"])
        for row in recomputed_rows
    } == {
        ("A", date(2024, 1, 1), 7),
        ("A", date(2024, 2, 1), 11),
        ("A", date(2024, 3, 1), 12),
        ("A", None, 10),
    }
    assert (
        main(
            [
                "current",
                "balances",
                "--source",
                str(tmp_path / "out"),
                "--target",
                str(tmp_path / "export"),
            ]
        )
        == 0
    )
    exported = pq.read_table(tmp_path / "export" / "balances.parquet")
    assert sorted(exported["closing_balance"].to_pylist()) == [7, 10, 11, 12]
