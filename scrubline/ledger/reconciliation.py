"""Reconcile ledger balances against recorded inventory for each item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_subtract

from scrubline.functions.exact import ExactNumber
from scrubline.functions.numbers import percent_sql
from scrubline.labels import (
    MATCHED,
    MISMATCHED,
    MOVEMENT_TYPES,
    NEVER_NEGATIVE,
    NOT_COMPARABLE,
    WENT_NEGATIVE,
)
from scrubline.ledger.balances import OPENING, Ledger

SUMMARY_NAME = "inventory_reconciliation"

# SQL expressions over the output columns of compute_item_totals.
TOTALS_BY_TYPE = {
    movement_type: ExactNumber.named(f"sum_{movement_type.lower()}")
    for movement_type in MOVEMENT_TYPES
}
NET_MOVEMENT = ExactNumber.named("net")
NEGATIVE_STATUS_EXPR = f"IF(lowest < 0, '{WENT_NEGATIVE}', '{NEVER_NEGATIVE}')"


def compute_item_totals(ledger: Ledger) -> DataFrame:
    """Aggregate the ledger for every item that has inventory or movements.

    The result has the columns for ``TOTALS_BY_TYPE``, ``NET_MOVEMENT`` and ``OPENING``, plus ``stock_qty`` and ``lowest``.
    """
    sums = {
        f"sum_{kind.lower()}": ExactNumber.of("quantity").summed(
            f"movement_type = '{kind}'"
        )
        for kind in MOVEMENT_TYPES
    }
    net_movement = (
        TOTALS_BY_TYPE["IN"]
        + TOTALS_BY_TYPE["RETURN"]
        - TOTALS_BY_TYPE["OUT"]
        + TOTALS_BY_TYPE["ADJUSTMENT"]
    )
    return ledger.by_item(sums).select("*", *net_movement.columns("net"))


def reconcile(ledger: Ledger) -> DataFrame:
    """Return the opening balance, totals by movement type, closing balance and match status of each item.

    Covers every item that has inventory or movements. The totals include all movements, while the opening balance
    excludes receipts for unknown purchase orders. An item's closing balance therefore differs from its recorded
    stock by exactly the quantity received without a valid order.
    """
    items_df = compute_item_totals(ledger).selectExpr(
        "item_id",
        f"try_cast(bround({OPENING.roundable}) AS BIGINT) AS opening_balance",
        *(
            f"try_cast({TOTALS_BY_TYPE[kind].roundable} AS BIGINT) AS total_{kind.lower()}"
            for kind in ("IN", "RETURN", "OUT")
        ),
        f"try_cast(bround({TOTALS_BY_TYPE['ADJUSTMENT'].roundable}) AS BIGINT) AS total_adjustment",
        f"try_cast(bround({(OPENING + NET_MOVEMENT).roundable}) AS BIGINT) AS closing_balance",
        "stock_qty AS inventory_qty",
        "lowest",
    )
    match_status_expr = f"""CASE WHEN difference IS NULL THEN '{NOT_COMPARABLE}'
                       WHEN difference = 0 THEN '{MATCHED}'
                       ELSE concat('{MISMATCHED} ', difference) END"""
    return items_df.withColumn(
        "difference", try_subtract("closing_balance", "inventory_qty")
    ).selectExpr(
        "* EXCEPT (lowest)",
        f"{match_status_expr} AS match_status",
        f"{NEGATIVE_STATUS_EXPR} AS has_negative_balance",
    )


def summarize_reconciliation(reconciliation_df: DataFrame) -> DataFrame:
    """Summarize :func:`reconcile` in one row that counts matched, mismatched, non-comparable and negative-balance items."""
    counts_df = reconciliation_df.selectExpr(
        "count(*) AS item_count",
        "count_if(difference = 0) AS matched",
        "count_if(difference <> 0) AS mismatched",
        "count_if(difference IS NULL) AS not_comparable",
        f"count_if(has_negative_balance = '{WENT_NEGATIVE}') AS negative_balance",
        "count_if(opening_balance < 0) AS negative_opening",
    )
    pct_metrics = ("matched", "mismatched", "negative_balance")
    return counts_df.selectExpr(
        "*",
        *(f"{percent_sql(name, 'item_count')} AS {name}_pct" for name in pct_metrics),
    )
