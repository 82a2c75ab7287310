"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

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
    ROW_NUMBER_COL,
)
from scrubline.streaming.movements import QualityStream
from scrubline.streaming.orders import OrderStream
from tests.support import create_arrow_table, collect_tuples, write_tables

MASTER_DATA = {
    CUSTOMERS: [{"customer_id": "C"}],
    PRODUCTS: [{"product_id": "P"}],
    INVENTORY: [{"item_id": "I"}],
    PURCHASES: [{"po_id": "P"}],
}
RECEIPT = {
    "item_id": "I",
    "movement_type": "in",
    "quantity": "0.1",
    "movement_date": "2024-05-01",
    "warehouse": "W",
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes any given records to the inbox and runs a stream over all available input."""
    source = write_tables(tmp_path / "masters", MASTER_DATA)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_stream(job: str, *records: dict) -> None:
        if records:
            table = ORDERS if job == "orders" else MOVEMENTS
            pq.write_table(
                create_arrow_table(table, records),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
        assert (
            main(
                [
                    "stream",
                    job,
                    "--source",
                    source,
                    "--inbox",
                    str(inbox),
                    "--target",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )

    return run_stream


def test_duplicate_orders_are_dropped_and_logged_across_restarts(
    spark, tmp_path, deliver
):
    order = {
        "order_id": "O",
        "customer_id": "C",
        "product_id": "P",
        "currency": "VND",
        "shipping_address": "{}",
    }
    order |= {"unit_price_vnd": "5", "discount_pct": "0", "order_date": "1999-01-01"}
    deliver("orders", {**order, ROW_NUMBER_COL: 8}, {**order, ROW_NUMBER_COL: 7})
    deliver(
        "orders",
        {**order, ROW_NUMBER_COL: 1},
        {**order, ROW_NUMBER_COL: 9, "currency": "vnd"},
        {**order, ROW_NUMBER_COL: 10, "product_id": None},
    )
    stream = OrderStream(spark, str(tmp_path / "out"))
    assert collect_tuples(stream.clean(), ROW_NUMBER_COL, "flag_entries") == [
        (7, 0),
        (9, 0),
        (10, 1),
    ]
    assert collect_tuples(stream.audit_log(), ROW_NUMBER_COL, "action") == [
        (1, "DROPPED_DUPLICATE"),
        (8, "DROPPED_DUPLICATE"),
    ]
    assert collect_tuples(stream.flags(), ROW_NUMBER_COL, "flag_type") == [
        (10, "ORPHAN_ORDER")
    ]


def test_quality_metrics_are_published_after_every_batch(spark, tmp_path, deliver):
    stream = QualityStream(spark, str(tmp_path / "out"))
    deliver("movement_quality", RECEIPT)
    assert collect_tuples(stream.counts()) == [("W", "2024-05", 1, 0, 0, 0, 0, 0.0)]
    deliver(
        "movement_quality",
        RECEIPT,
        RECEIPT,
        {**RECEIPT, "item_id": "?", "reference_po": "?", "quantity": "-1"},
    )
    assert collect_tuples(stream.counts()) == [("W", "2024-05", 4, 0, 1, 1, 1, 25.0)]
