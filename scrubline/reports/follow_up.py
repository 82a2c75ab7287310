"""Follow-up reports: reorder suggestions, supplier scorecards and supply risks."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scrubline.functions.numbers import percent_sql, integer_sum_sql
from scrubline.functions.text import quoted_list
from scrubline.labels import ACTIVE
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.frames import with_column_evaluated_once
from scrubline.operators.joins import even_join
from scrubline.reports.inventory import with_stock_value
from scrubline.reports.movements import (
    ISSUED,
    to_movement_flows,
    pivot_by_movement_type,
)
from scrubline.reports.procurement import (
    LONG_LEAD_DAYS,
    NOT_CANCELLED,
    VALID_LEAD_TIME_CONDITION,
    match_receipts,
    with_lead_time,
)
from scrubline.sources.storage import stage

OPEN_STATUSES = ("pending", "approved")


def build_reorder_report(
    inventory_df: DataFrame, purchases_df: DataFrame, suppliers_df: DataFrame
) -> DataFrame:
    """List items at or below their reorder point, with the quantity on order and a suggested order quantity.

    Uses the last row for each item, order and supplier. The target level is the maximum stock, or the reorder point
    if that is higher (a case flagged during cleaning).
    """
    detail_cols = [
        "item_name",
        "category",
        "stock_qty",
        "reorder_point",
        "max_stock",
        "supplier_id",
    ]
    low_stock_df = stage(
        last_per_key(
            with_stock_value(inventory_df), "item_id", [*detail_cols, "needs_reorder"]
        ).filter("needs_reorder"),
        "low",
    )
    orders_df = last_per_key(purchases_df, "po_id", ["item_id", "status", "quantity"])
    open_by_item = orders_df.filter(
        f"status IN ({quoted_list(OPEN_STATUSES)}) AND quantity > 0"
    ).groupBy("item_id")
    on_order_df = open_by_item.agg(expr(f"{integer_sum_sql('quantity')} AS coming"))
    latest_suppliers_df = last_per_key(
        suppliers_df, "supplier_id", ["supplier_name", "is_active"]
    )
    joined_df = even_join(
        low_stock_df.join(on_order_df, "item_id", "left"),
        latest_suppliers_df,
        ["supplier_id"],
        spread_by=["item_id"],
        census=low_stock_df,
    )
    return joined_df.selectExpr(
        "item_id",
        *detail_cols,
        "supplier_name",
        f"is_active = '{ACTIVE}' AS supplier_active",
        "try_cast(ifnull(coming, 0) AS BIGINT) AS on_order_qty",
        "bigint(greatest(greatest(max_stock, reorder_point) - stock_qty - ifnull(coming, 0), 0)) AS suggested_qty",
    )


def build_supplier_scorecard(
    purchases_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Compute order counts and cancellation, in-full, on-time and return rates for each supplier id."""
    orders_df = match_receipts(purchases_df, movements_df, also=["supplier_id"]).filter(
        "supplier_id IS NOT NULL"
    )
    delivered_count_sql = "count_if(receipt_rows > 0)"
    metrics = {
        "po_count": "count(*)",
        "cancelled_pct": percent_sql("count_if(status = 'cancelled')", "count(status)"),
        "delivered_count": delivered_count_sql,
        "in_full_pct": percent_sql(
            "count_if(outcome IN ('complete', 'over'))", delivered_count_sql
        ),
        "on_time_pct": percent_sql("count_if(days_late <= 0)", "count(days_late)"),
        "with_returns_pct": percent_sql(
            "count_if(receipt_rows > 0 AND returned_qty > 0)", delivered_count_sql
        ),
    }
    return orders_df.groupBy("supplier_id").agg(
        *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )


def assess_supply_risks(
    inventory_df: DataFrame, purchases_df: DataFrame, movements_df: DataFrame, year: int
) -> DataFrame:
    """Compute lead times, days of cover at the reorder point and supplier concentration for each item.

    Days of cover is the reorder point from the item's last row divided by the mean daily quantity issued in ``year``.
    Cancelled purchases are excluded. Metrics with no input rows or a zero denominator are null.
    """
    year_movements_df = with_column_evaluated_once(
        movements_df, "movement_year", F.year("movement_date")
    ).filter(col("movement_year") == year)
    issued_df = pivot_by_movement_type(
        to_movement_flows(year_movements_df), ["item_id"], "OUT"
    )
    usage_df = issued_df.selectExpr(
        "item_id", f"{ISSUED.double} / {365 + calendar.isleap(year)} AS daily_out_qty"
    )
    items_df = last_per_key(inventory_df, "item_id", ["category", "reorder_point"])
    return (
        items_df.join(_summarize_sourcing(purchases_df), "item_id", "left")
        .join(usage_df, "item_id", "left")
        .selectExpr(
            "item_id",
            "category",
            "reorder_point",
            "try_divide(lead_days, timed) AS mean_lead_days",
            f"{percent_sql('slow', 'timed')} AS long_lead_pct",
            "ifnull(daily_out_qty, 0) AS daily_out_qty",
            "try_divide(reorder_point, daily_out_qty) AS cover_days",
            "ifnull(suppliers, 0) AS supplier_count",
            "leader.supplier_id AS top_supplier_id",
            f"{percent_sql('leader.spend', 'spend')} + 0 AS top_supplier_pct",
        )
    )


def _summarize_sourcing(purchases_df: DataFrame) -> DataFrame:
    """Aggregate lead times and spend by item and supplier, then roll up by item.

    ``leader`` is the supplier with the highest spend, with ties broken by the smallest id.
    """
    metrics = {
        "lead_days": f"sum(lead_time_days) FILTER (WHERE {VALID_LEAD_TIME_CONDITION})",
        "timed": f"count_if({VALID_LEAD_TIME_CONDITION})",
        "slow": f"count_if({VALID_LEAD_TIME_CONDITION} AND lead_time_days > {LONG_LEAD_DAYS})",
        "spend": integer_sum_sql("total_amount"),
    }
    by_item_supplier = with_lead_time(purchases_df.filter(NOT_CANCELLED)).groupBy(
        "item_id", "supplier_id"
    )
    return (
        by_item_supplier.agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
        .groupBy("item_id")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            expr("count(supplier_id) AS suppliers"),
            expr(
                "min(struct(-spend AS rank, supplier_id, spend)) FILTER (WHERE supplier_id IS NOT NULL) AS leader"
            ),
        )
    )
