"""Tests for the stock ledger, including a worked example and a single item that spans many partitions."""

from __future__ import annotations

import random
from datetime import date
from fractions import Fraction
from itertools import accumulate

import pytest

from scrubline.ledger.balances import OPENING, Ledger, month_end_balances
from scrubline.ledger.reconciliation import compute_item_totals, reconcile
from scrubline.plans.supply_chain import clean_inventory, clean_movements
from scrubline.rules.links import check_link
from scrubline.sources.dictionaries import DEFAULT_ALIASES, build_alias_table
from scrubline.sources.tables import (
    INVENTORY,
    MOVEMENT_PURCHASE_FK,
    MOVEMENTS,
    PURCHASES,
    ROW_NUMBER_COL,
)
from tests.support import create_raw_df, collect_tuples


def books(spark, stock_qty: int, *movement_rows: tuple):
    fields = ("movement_type", "quantity", "movement_date", "reference_po")
    raw_df = create_raw_df(
        spark,
        MOVEMENTS,
        *(
            {"movement_id": f"M{n}", "item_id": "I", **dict(zip(fields, values))}
            for n, values in enumerate(movement_rows, 1)
        ),
    )
    movements_plan = clean_movements(raw_df, build_alias_table(spark, DEFAULT_ALIASES))
    validated_plan = movements_plan.apply(
        check_link,
        MOVEMENT_PURCHASE_FK,
        create_raw_df(spark, PURCHASES, {"po_id": "P"}),
    )
    inventory_df = create_raw_df(
        spark,
        INVENTORY,
        {"item_id": "I", "stock_qty": "999"},
        {"item_id": "I", "stock_qty": str(stock_qty)},
    )
    return validated_plan.rows, clean_inventory(inventory_df).clean()


@pytest.fixture(scope="module")
def example(spark):
    return books(
        spark,
        10,
        ("nhập kho", "30", "2024-02-05", "P"),
        ("OUT", "-25", "2024-01-02"),
        ("adj", "-4", "2024-01-03"),
        ("IN", "7", "2024-01-04", "no such order"),
        ("mystery", "9"),
    )


def test_worked_example(example):
    ledger = Ledger(*example)
    assert collect_tuples(
        ledger.running_balance(),
        "sequence_no",
        "movement_id",
        "opening_balance",
        "running_balance",
    ) == [
        (1, "M2", 9, -16),
        (2, "M3", 9, -20),
        (3, "M4", 9, -20),
        (4, "M1", 9, 10),
        (5, "M5", 9, 10),
    ]
    assert collect_tuples(ledger.flags(), "row_id", "value") == [
        ("M2", "-16"),
        ("M3", "-20"),
        ("M4", "-20"),
    ]
    assert ledger.flags().first().note.endswith("(opening balance 9)")
    assert collect_tuples(reconcile(ledger)) == [
        ("I", 9, 37, 0, 25, -4, 17, 10, 7, "⚠️ Lệch 7", "⚠️ Có")
    ]
    assert collect_tuples(ledger.shortfall_episodes()) == [
        ("I", 1, 3, date(2024, 1, 2), date(2024, 2, 5), 3, -20)
    ]


def test_month_end_balances(example):
    balances = collect_tuples(
        month_end_balances(*example, 2024), "month_end", "balance"
    )
    assert (
        balances[:2] == [(date(2024, 1, 31), -20), (date(2024, 2, 29), 10)]
        and len(balances) == 12
    )


def test_fractional_quantities_sum_exactly(spark):
    ledger = Ledger(*books(spark, 0, ("IN", "0.3"), ("OUT", "0.1"), ("OUT", "0.2")))
    assert collect_tuples(
        ledger.running_balance(), "sequence_no", "running_balance"
    ) == [(1, 0.3), (2, 0.2), (3, 0.0)]
    assert ledger.flags().isEmpty()


def test_quantities_retain_full_precision(spark):
    thirds = [
        ("IN", "0.3333333333333333"),
        ("IN", "0.3333333333333333"),
        ("IN", "0.3333333333333334"),
    ]
    assert collect_tuples(reconcile(Ledger(*books(spark, 1, *thirds))), "total_in") == [
        (1,)
    ]
    ledger = Ledger(
        *books(
            spark,
            0,
            ("OUT", "4e-13"),
            ("IN", "4e-13"),
            ("OUT", "1e-200"),
            ("IN", "1e-200"),
        )
    )
    assert collect_tuples(
        ledger.running_balance(), "sequence_no", "running_balance", "is_negative"
    ) == [
        (1, -4e-13, True),
        (2, 0, False),
        (3, -1e-200, True),
        (4, 0, False),
    ]


def test_ledger_handles_single_item_and_date_across_partitions(spark, as_if_large):
    rng = random.Random(3)
    balances = [rng.choice([-2, -1, -1, -1, 0, 3]) for _ in range(600)] + [0]
    deltas = [after - before for before, after in zip([0, *balances], balances)]
    ledger = Ledger(
        *books(spark, 0, *(("adj", str(delta), "2024-01-01") for delta in deltas))
    )
    assert collect_tuples(
        ledger.running_balance(), "sequence_no", "running_balance"
    ) == list(enumerate(balances, 1))

    negative_runs = "".join("-" if balance < 0 else " " for balance in balances).split()
    assert collect_tuples(
        ledger.shortfall_episodes(), "episode_no", "movement_rows"
    ) == list(enumerate(map(len, negative_runs), 1))


def test_min_balances_from_partial_aggregates_match_sequential_ledger(
    spark, as_if_large
):
    rng = random.Random(5)
    stock_by_item = {
        item: rng.randrange(9)
        for item in ["busy", "idle", *(f"I{number}" for number in range(30))]
    }
    skewed_item_ids = ["busy"] * 40 + [
        "unstocked",
        *(f"I{number}" for number in range(30)),
    ]
    dates = [None, date(2024, 1, 1), date(2024, 1, 2)]
    amounts = ["0.1", "0.7", "2", "0.3333333333333333"]
    movement_rows = [
        (
            row_number,
            rng.choice(skewed_item_ids),
            rng.choice(dates),
            rng.choice("+-") + rng.choice(amounts),
        )
        for row_number in range(900)
    ]
    movements_df = spark.createDataFrame(
        movement_rows,
        f"{ROW_NUMBER_COL} bigint, item_id string, movement_date date, amount string",
    )
    column_exprs = (
        "double(amount) AS quantity",
        "'M' AS movement_id",
        "'ADJUSTMENT' AS movement_type",
    )
    movements_df = movements_df.selectExpr(
        "*", *column_exprs, f"false AS {MOVEMENT_PURCHASE_FK.marker}"
    )
    inventory_df = spark.createDataFrame(
        [(0, *item) for item in stock_by_item.items()],
        [ROW_NUMBER_COL, "item_id", "stock_qty"],
    )

    expected = [("idle", None, None), ("unstocked", None, None)]
    sorted_movements = sorted(
        movement_rows, key=lambda movement: movement[2] or date.max
    )
    for item in stock_by_item.keys() & skewed_item_ids:
        deltas = [
            Fraction(amount)
            for _, movement_item, _, amount in sorted_movements
            if movement_item == item
        ]
        opening_balance = stock_by_item[item] - sum(deltas)
        expected.append(
            (
                item,
                float(opening_balance),
                float(opening_balance + min(accumulate(deltas))),
            )
        )
    totals_df = compute_item_totals(Ledger(movements_df, inventory_df))
    assert collect_tuples(
        totals_df.selectExpr("item_id", OPENING.double, "lowest")
    ) == sorted(expected)


def test_detects_shortfall_from_quantities_below_decimal_scale(spark):
    tiny_movements = [("OUT", "4e-25")] * 4 + [("IN", "4e-25")] * 4
    ledger = Ledger(
        *books(spark, 0, ("IN", "1e-24"), *tiny_movements, ("OUT", "1e-24"))
    )
    assert compute_item_totals(ledger).first().lowest == pytest.approx(
        -6e-25, rel=1e-9, abs=0
    )
