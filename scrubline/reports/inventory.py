"""Inventory valuation and reorder status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, when

from scrubline.functions.text import trim
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.frames import top_n
from scrubline.sources.tables import ROW_NUMBER_COL

TOP_ITEMS = 15

# Values that mean "yes" in a cleaned table, including after a round trip through a spreadsheet.
YES_SPELLINGS = ("Có", "Co", "True", "1")


def with_stock_value(inventory_df: DataFrame) -> DataFrame:
    """Add ``stock_value`` as an exact decimal and convert ``needs_reorder`` to a boolean."""
    return inventory_df.withColumns(
        {
            "stock_value": expr(
                "ifnull(CAST(stock_qty AS DECIMAL(19,0)) * unit_cost_vnd, 0)"
            ),
            "needs_reorder": when(
                trim("needs_reorder").isin(*YES_SPELLINGS), True
            ).otherwise(False),
        }
    )


def get_item_categories(inventory_df: DataFrame) -> DataFrame:
    """Return the category from each item's last row, omitting items where it is null."""
    return last_per_key(inventory_df, "item_id", ["category"]).filter(
        "category IS NOT NULL"
    )


def summarize_inventory_by_category(inventory_df: DataFrame) -> DataFrame:
    """Compute the stock value, item count and reorder count per category."""
    return (
        with_stock_value(inventory_df)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            expr("try_cast(sum(stock_value) AS BIGINT) AS total_value"),
            expr("count(item_id) AS item_count"),
            expr("count_if(needs_reorder) AS reorder_count"),
            expr("count(item_id) - count_if(needs_reorder) AS normal_count"),
        )
    )


def get_top_items_by_value(
    inventory_df: DataFrame, limit: int = TOP_ITEMS
) -> DataFrame:
    """Return the inventory rows with the highest stock value."""
    return top_n(
        with_stock_value(inventory_df), limit, desc("stock_value"), ROW_NUMBER_COL
    ).selectExpr(
        "place",
        "item_id",
        "item_name",
        "category",
        "stock_qty",
        "unit_cost_vnd",
        "try_cast(stock_value AS BIGINT) AS inventory_value",
        "needs_reorder",
    )
