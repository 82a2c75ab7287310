"""Supply chain summary: KPIs and the categories to prioritize."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.numbers import percent_sql, integer_sum_sql
from scrubline.operators.frames import union_all
from scrubline.reports import procurement
from scrubline.reports.inventory import with_stock_value
from scrubline.reports.movements import (
    RECEIVED,
    RETURNED,
    net_flow_sql,
    pivot_by_movement_type,
)

CONCENTRATION_TOP_N = 3


def compute_kpis(
    purchases_df: DataFrame,
    inventory_df: DataFrame,
    flows_df: DataFrame,
    top_suppliers_df: DataFrame,
    monthly_df: DataFrame,
) -> DataFrame:
    """Compute a single row of KPIs from the cleaned tables and the top supplier and monthly value reports."""
    cancelled_pct_sql = percent_sql("count_if(status = 'cancelled')", "count(*)")
    section_dfs = [
        purchases_df.selectExpr(
            "count(*) AS po_rows",
            f"try_cast({integer_sum_sql('total_amount')} AS BIGINT) AS po_value",
            "min(order_date) AS first_order_date",
            "max(order_date) AS last_order_date",
        ),
        top_suppliers_df.filter(f"place <= {CONCENTRATION_TOP_N}").selectExpr(
            "max_by(cumulative_pct, place) AS top3_pct"
        ),
        purchases_df.selectExpr(f"{cancelled_pct_sql} AS cancelled_pct"),
        monthly_df.selectExpr("max(mean_monthly_value) AS mean_monthly_value"),
        procurement.summarize_lead_times(purchases_df).selectExpr(
            "mean_days AS mean_lead_days",
            "median_days AS median_lead_days",
            "long_lead_pct",
        ),
        with_stock_value(inventory_df).selectExpr(
            "count_if(needs_reorder) AS reorder_items",
            f"{percent_sql('count_if(needs_reorder)', 'count(*)')} AS reorder_pct",
            f"try_cast({integer_sum_sql('stock_value')} AS BIGINT) AS inventory_value",
        ),
        pivot_by_movement_type(flows_df, [], "IN", "OUT", "RETURN").selectExpr(
            *net_flow_sql(),
            f"{percent_sql(RETURNED.double, RECEIVED.double)} AS return_pct",
        ),
    ]
    subqueries = {
        f"section_{i}": df.selectExpr("struct(*)").scalar()
        for i, df in enumerate(section_dfs)
    }
    single_row_df = purchases_df.sparkSession.range(0, 1, numPartitions=1)
    return single_row_df.withColumns(subqueries).select(
        *(f"{name}.*" for name in subqueries)
    )


def build_recommendations(
    purchases_df: DataFrame, inventory_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return the top category by each of stock value, items to reorder and orders with long lead times."""
    by_category = (
        with_stock_value(inventory_df)
        .filter("category IS NOT NULL")
        .groupBy("category")
    )
    stock_df = by_category.agg(
        expr("sum(stock_value) AS value"),
        expr("sum(IF(needs_reorder, 1, NULL)) AS items"),
    )
    topic_dfs = [
        stock_df.selectExpr(
            "category",
            "explode(map('stock_value', value, 'reorder', items)) AS (topic, measure)",
        ),
        procurement.count_long_lead_times_by_category(
            purchases_df, categories_df
        ).selectExpr("category", "'long_lead' AS topic", "po_rows AS measure"),
    ]
    return (
        union_all(topic_dfs)
        .filter("measure IS NOT NULL")
        .groupBy("topic")
        .agg(
            expr("min_by(category, struct(-measure, category)) AS category"),
            expr("try_cast(max(measure) AS BIGINT) AS measure"),
        )
    )
