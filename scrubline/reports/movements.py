"""Stock movement reports: warehouse receipts, issues and returns.

Reports take *flows*: the output of :func:`to_movement_flows`, or of :func:`aggregate_flows` when several share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from scrubline.functions.dates import year_month
from scrubline.functions.exact import ExactNumber
from scrubline.functions.text import quoted_list
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.frames import (
    fill_pivot_grid,
    with_column_evaluated_once,
    top_n,
)
from scrubline.reports.inventory import TOP_ITEMS

FLOW_KEYS = ("item_id", "movement_type", "movement_ym")
QUANTITY, RECEIVED, ISSUED, RETURNED = map(
    ExactNumber.named, ("qty", "in", "out", "return")
)


def to_movement_flows(movements_df: DataFrame) -> DataFrame:
    """Select the item, type, month and exact ``QUANTITY`` of each cleaned movement, with ``movement_rows`` set to 1."""
    with_month_df = movements_df.withColumn("movement_ym", year_month("movement_date"))
    return with_month_df.select(
        *FLOW_KEYS,
        expr("1L AS movement_rows"),
        *ExactNumber.of("quantity").columns("qty"),
    )


def aggregate_flows(flows_df: DataFrame, *keys: str) -> DataFrame:
    """Sum row counts and quantities by a subset of ``FLOW_KEYS``."""
    return flows_df.groupBy(*keys).agg(
        expr("sum(movement_rows) AS movement_rows"), *QUANTITY.summed().columns("qty")
    )


def pivot_by_movement_type(
    flows_df: DataFrame, keys: list[str], *movement_types: str
) -> DataFrame:
    """Pivot exact quantities by movement type (e.g. ``RECEIVED``), omitting groups with none of the given types."""
    cols_by_type = (
        QUANTITY.summed(f"movement_type = '{type_name}'").columns(type_name.lower())
        for type_name in movement_types
    )
    filtered_df = flows_df.filter(f"movement_type IN ({quoted_list(movement_types)})")
    return filtered_df.groupBy(*keys).agg(
        *(col for cols in cols_by_type for col in cols)
    )


def summarize_by_movement_type(flows_df: DataFrame) -> DataFrame:
    """Compute the movement count and total quantity per type. Unknown types keep their original spelling."""
    totals_df = aggregate_flows(
        flows_df.filter("movement_type IS NOT NULL"), "movement_type"
    )
    return totals_df.selectExpr(
        "movement_type", "movement_rows", f"{QUANTITY.double} AS total_qty"
    )


def count_by_type_and_category(
    flows_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Count movements for every combination of movement type and item category."""
    item_totals_df = aggregate_flows(
        flows_df.filter("movement_type IS NOT NULL"), "item_id", "movement_type"
    )
    by_type_category = item_totals_df.join(categories_df, "item_id").groupBy(
        "movement_type", "category"
    )
    counts_df = by_type_category.agg(expr("sum(movement_rows) AS movement_rows"))
    return fill_pivot_grid(counts_df, "movement_type", "category", "movement_rows")


def compute_monthly_net_flow(flows_df: DataFrame) -> DataFrame:
    """Compute the received, issued and net quantities per month."""
    with_month_df = with_column_evaluated_once(
        flows_df, "movement_ym", F.col("movement_ym")
    ).filter("movement_ym IS NOT NULL")
    return pivot_by_movement_type(
        with_month_df, ["movement_ym"], "IN", "OUT"
    ).selectExpr("movement_ym", *net_flow_sql())


def net_flow_sql() -> list[str]:
    """Return SQL for ``in_qty``, ``out_qty`` and ``net_qty`` over the output of :func:`pivot_by_movement_type`."""
    return [
        f"{RECEIVED.double} AS in_qty",
        f"{ISSUED.double} AS out_qty",
        f"{(RECEIVED - ISSUED).double} AS net_qty",
    ]


def get_top_issued_items(
    flows_df: DataFrame, inventory_df: DataFrame, limit: int = TOP_ITEMS
) -> DataFrame:
    """Return the top items by issued quantity. Ids missing from inventory are dropped after ranking, leaving gaps."""
    issued_df = pivot_by_movement_type(
        flows_df.filter("item_id IS NOT NULL"), ["item_id"], "OUT"
    )
    sortable_df = issued_df.select("item_id", *ISSUED.carried.columns("out"))
    top_items_df = top_n(sortable_df, limit, *map(desc, ISSUED.parts("out")), "item_id")
    return top_items_df.join(
        last_per_key(inventory_df, "item_id", ["item_name", "category"]), "item_id"
    ).selectExpr(
        "place", "item_id", f"{ISSUED.double} AS out_qty", "item_name", "category"
    )


def compute_return_rates(flows_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Compute returned quantity as a percentage of received quantity per item category, to one decimal place."""
    item_totals_df = aggregate_flows(flows_df, "item_id", "movement_type").join(
        categories_df, "item_id"
    )
    totals_df = pivot_by_movement_type(
        item_totals_df, ["category"], "IN", "RETURN"
    ).selectExpr(
        "*", f"{RECEIVED.double} AS in_qty", f"{RETURNED.double} AS return_qty"
    )
    # Estimate the rate to the nearest 0.05% in floating point, then round using the sign of the exact residual.
    approx_df = with_column_evaluated_once(
        totals_df, "twentieths", expr("rint(try_divide(2000 * return_qty, in_qty))")
    )
    residual_df = approx_df.select(
        "*", *(RETURNED.times("2000") - RECEIVED.times("twentieths")).columns("excess")
    )
    rate_sql = f"rint(twentieths / 2 + ifnull(sign({ExactNumber.named('excess').double}), 0) / 4) / 10"
    return residual_df.selectExpr(
        "category", "in_qty", "return_qty", f"{rate_sql} AS return_pct"
    )
