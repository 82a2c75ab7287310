"""Compute each item's running balance after every movement.

Inventory records the closing stock after all movements. Starting the ledger at 0 would produce false negative
balances, so the opening balance is derived as the recorded stock minus the net movement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, bround, expr, inline, struct

from scrubline.flag_notes import FLAG_NOTES
from scrubline.functions.exact import ExactNumber
from scrubline.functions.numbers import format_number_sql
from scrubline.functions.text import quoted
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.running import (
    SLICE,
    with_running_totals,
    slice_crowded_groups,
    with_slice_running_totals,
)
from scrubline.sources.storage import stage
from scrubline.sources.tables import MOVEMENT_PURCHASE_FK, ROW_NUMBER_COL

BOOKING_COLUMNS = ("item_id", "movement_date", "movement_type", "quantity")

# A movement's effect on stock. Receipts and returns that reference an unknown purchase order are untrusted and count as 0.
SIGNED_QUANTITY = f"""CASE WHEN {MOVEMENT_PURCHASE_FK.marker} THEN 0
                           WHEN movement_type IN ('IN', 'RETURN', 'ADJUSTMENT') THEN quantity
                           WHEN movement_type = 'OUT' THEN 0 - quantity
                           ELSE 0 END"""

CHANGE, OPENING, BALANCE = map(ExactNumber.named, ("change", "opening", "balance"))


def get_current_stock(inventory_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``item_id``, ``stock_qty`` and ``extra_columns`` from each item's last clean inventory row."""
    return last_per_key(inventory_df, "item_id", ["stock_qty", *extra_columns])


class Ledger:
    """Stock movements ordered by date (nulls last), then by source row number.

    Args:
        movements_df: clean movements with the marker column from the purchase order foreign key check.
        inventory_df: the clean inventory.

    Attributes:
        stock: the recorded stock of each item.
    """

    def __init__(self, movements_df: DataFrame, inventory_df: DataFrame) -> None:
        columns = [
            ROW_NUMBER_COL,
            "movement_id",
            *BOOKING_COLUMNS,
            MOVEMENT_PURCHASE_FK.marker,
        ]
        signed_df = movements_df.filter("item_id IS NOT NULL").selectExpr(
            *columns, f"{SIGNED_QUANTITY} AS signed_qty"
        )
        sliced = slice_crowded_groups(
            signed_df, ["item_id"], [asc_nulls_last("movement_date"), ROW_NUMBER_COL]
        )
        self._sliced = sliced.with_rows(
            sliced.rows.select("*", *ExactNumber.of("signed_qty").columns("change"))
        )
        self.stock = get_current_stock(inventory_df)

    @cached_property
    def entries(self) -> DataFrame:
        """Movements with a non-null item id, plus ``sequence_no`` and the exact ``CHANGE``, ``OPENING`` and ``BALANCE``.

        The last two are also exposed as the double columns ``opening`` and ``balance``, and are null for items
        missing from inventory.
        """
        return (
            with_running_totals(
                self._sliced,
                {"sequence_no": "1", **CHANGE.parts("moved")},
                per_group=self.stock,
            )
            .select(
                "*",
                *(
                    ExactNumber("stock_qty") - ExactNumber.named("moved", "_total")
                ).columns("opening"),
            )
            .select("*", *(OPENING + ExactNumber.named("moved")).columns("balance"))
            .selectExpr(
                "*", f"{OPENING.double} AS opening", f"{BALANCE.double} AS balance"
            )
        )

    def by_item(self, aggregates: Mapping[str, ExactNumber]) -> DataFrame:
        """Return ``stock_qty``, ``OPENING``, the ``lowest`` balance and ``aggregates`` per item in inventory or movements.

        ``aggregates`` are built with :meth:`ExactNumber.summed` and are 0 for items without movements. The balances
        are null unless the item appears in both tables.

        Per-movement balances are not computed. Each slice of an item is aggregated to its net movement and its minimum
        running total. A slice's opening balance is the stock minus the net movement of that slice and all later ones.
        """
        slice_totals_df = (
            with_slice_running_totals(self._sliced, CHANGE.parts("so_far"))
            .groupBy("item_id", SLICE)
            .agg(
                *(
                    column
                    for name, total in aggregates.items()
                    for column in total.columns(name)
                ),
                *CHANGE.summed().columns("moved"),
                ExactNumber.named("so_far").each("{}").lowest("dip"),
            )
        )
        # This window processes at most one row per slice.
        reverse_cumsum_template = f"sum({{}}) OVER (PARTITION BY item_id ORDER BY {SLICE} DESC ROWS UNBOUNDED PRECEDING)"
        item_totals_df = (
            slice_totals_df.select(
                "*",
                "dip.*",
                *ExactNumber.named("moved")
                .each(reverse_cumsum_template)
                .columns("onwards"),
            )
            .select(
                "*",
                *(ExactNumber.named("dip") - ExactNumber.named("onwards")).columns(
                    "over_stock"
                ),
            )
            .groupBy("item_id")
            .agg(
                *(
                    column
                    for name in [*aggregates, "moved"]
                    for column in ExactNumber.named(name).summed().columns(name)
                ),
                ExactNumber.named("over_stock").lowest("least"),
            )
            .select("*", "least.*")
        )
        stock_qty = ExactNumber("stock_qty")
        return item_totals_df.join(self.stock, "item_id", "full").select(
            "item_id",
            "stock_qty",
            *(stock_qty - ExactNumber.named("moved")).columns("opening"),
            expr((stock_qty + ExactNumber.named("least")).double).alias("lowest"),
            *(
                column
                for name in aggregates
                for column in ExactNumber.named(name)
                .each("ifnull({}, 0)")
                .columns(name)
            ),
        )

    def running_balance(self) -> DataFrame:
        """Return one row per movement of an inventory item, with the item's opening and running balances."""
        return self.entries.filter("stock_qty IS NOT NULL").selectExpr(
            ROW_NUMBER_COL,
            "movement_id",
            "item_id",
            "movement_date",
            "sequence_no",
            "signed_qty",
            "opening AS opening_balance",
            "balance AS running_balance",
            "balance < 0 AS is_negative",
        )

    def flags(self, also: Sequence[str] = ()) -> DataFrame:
        """Return a ``NEGATIVE_BALANCE`` flag for every movement that leaves the balance below zero.

        ``also`` lists extra SQL expressions to select.
        """
        return negative_balance_flags(
            self.entries, shown=bround(expr(BALANCE.roundable), 2), also=also
        )

    def shortfall_episodes(self) -> DataFrame:
        """Return one row per run of consecutive negative balances, with its start, lowest balance and recovery date.

        This is a gaps-and-islands query. The previous balance is the row's balance minus its change, so the start and
        end of a run can be detected without a lag. A running count of the starts then numbers the runs.
        """
        was_negative_expr = f"sequence_no > 1 AND {(BALANCE - CHANGE).double} < 0"
        marked_df = self.entries.selectExpr(
            ROW_NUMBER_COL,
            "item_id",
            "movement_date",
            SLICE,
            "balance",
            "balance < 0 AS short",
            f"{was_negative_expr} AS short_before",
        )
        episode_rows_df = stage(marked_df.filter("short OR short_before"), "shortfalls")
        numbered_df = with_running_totals(
            self._sliced.with_rows(episode_rows_df),
            {"episode_no": "int(short AND NOT short_before)"},
        )
        return numbered_df.groupBy("item_id", "episode_no").agg(
            expr(f"min({ROW_NUMBER_COL}) FILTER (WHERE NOT short_before) AS first_row"),
            expr("min(movement_date) FILTER (WHERE NOT short_before) AS start_date"),
            expr("min(movement_date) FILTER (WHERE NOT short) AS recovered_date"),
            expr("count_if(short) AS movement_rows"),
            expr("min(balance) AS lowest_balance"),
        )


def negative_balance_flags(
    entries: DataFrame, shown: Column, also: Sequence[str] = ()
) -> DataFrame:
    """Return flags for ledger ``entries`` with a negative balance, using ``shown`` as the reported value."""
    note_template = quoted(f"{FLAG_NOTES['NEGATIVE_BALANCE']} (opening balance %s)")
    return (
        entries.filter("balance < 0")
        .withColumn("shown", shown)
        .selectExpr(
            ROW_NUMBER_COL,
            "movement_id AS row_id",
            "'NEGATIVE_BALANCE' AS flag_type",
            "'running_balance' AS field",
            f"{format_number_sql('shown')} AS value",
            f"format_string({note_template}, {format_number_sql('opening')}) AS note",
            *also,
        )
    )


def month_end_balances(
    movements_df: DataFrame, inventory_df: DataFrame, year: int
) -> DataFrame:
    """Return the balance and value of every inventory item at each month end of ``year``.

    Each balance is the current stock minus later movements, so twelve conditional sums per item avoid building the
    full ledger. Movements with a null date count as later than any month end.
    """
    month_ends = {
        f"after_{month}": f"last_day(make_date({year}, {month}, 1))"
        for month in range(1, 13)
    }
    signed_df = movements_df.selectExpr(
        "item_id", "movement_date", f"{SIGNED_QUANTITY} AS signed_qty"
    )
    changes_df = signed_df.select("*", *ExactNumber.of("signed_qty").columns("change"))
    agg_exprs, month_structs = [], []
    for name, month_end in month_ends.items():
        agg_exprs += CHANGE.summed(
            f"movement_date IS NULL OR movement_date > {month_end}"
        ).columns(name)
        balance = ExactNumber("stock_qty") - ExactNumber.named(name).each(
            "ifnull({}, 0)"
        )
        month_structs.append(
            struct(expr(month_end).alias("month_end"), *balance.columns("balance"))
        )
    items_df = get_current_stock(inventory_df, "unit_cost_vnd").join(
        changes_df.groupBy("item_id").agg(*agg_exprs), "item_id", "left"
    )
    return items_df.select(
        "item_id", "unit_cost_vnd", inline(array(*month_structs))
    ).selectExpr(
        "item_id",
        "month_end",
        f"{BALANCE.double} AS balance",
        f"{BALANCE.double} * unit_cost_vnd + 0 AS stock_value",
    )
