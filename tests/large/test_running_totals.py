from __future__ import annotations

import pytest

from scrubline.ledger import balances
from scrubline.ledger.reconciliation import reconcile
from scrubline.operators import running
from scrubline.sources.tables import MOVEMENT_PURCHASE_FK, ROW_NUMBER_COL
from tests.support import collect_tuples


@pytest.mark.parametrize("busy_rows", [0, 5000])
def test_only_movements_of_skewed_items_are_range_partitioned(
    spark, shuffles, monkeypatch, busy_rows
):
    movements_df = spark.range(0, 300 + busy_rows, numPartitions=2).selectExpr(
        f"id AS {ROW_NUMBER_COL}",
        "string(id) AS movement_id",
        "string(IF(id < 300, id % 20, 0)) AS item_id",
        "date_from_unix_date(int(nullif(id % 7, 0))) AS movement_date",
        "'ADJUSTMENT' AS movement_type",
        "hash(id) % 50 / 10 AS quantity",
        f"id % 11 = 0 AS {MOVEMENT_PURCHASE_FK.marker}",
    )
    inventory_df = spark.range(-2, 18, numPartitions=1).selectExpr(
        f"id AS {ROW_NUMBER_COL}", "string(id) item_id", "3L stock_qty"
    )

    def collect_ledger_outputs() -> list:
        ledger = balances.Ledger(movements_df, inventory_df)
        return [
            collect_tuples(df)
            for df in (
                ledger.running_balance(),
                ledger.shortfall_episodes(),
                reconcile(ledger),
            )
        ]

    sliced_row_counts = []
    original_slice_by_range = running.slice_by_range
    monkeypatch.setattr(
        running,
        "slice_by_range",
        lambda df, *args: sliced_row_counts.append(df.count())
        or original_slice_by_range(df, *args),
    )
    actual = collect_ledger_outputs()
    assert sliced_row_counts == ([busy_rows + 15] if busy_rows else [])
    monkeypatch.setattr(balances, "slice_crowded_groups", original_slice_by_range)
    assert all(actual) and actual == collect_ledger_outputs()
