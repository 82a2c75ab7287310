"""Revenue from store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.dates import year_month
from scrubline.functions.numbers import integer_sum_sql


def compute_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Compute revenue from completed sales per region and month, before and after discounts.

    ``conflict_rows`` counts the rows in each group with a negative amount, which a completed sale should not have.
    """
    completed_sales = sales.filter("lower(status) = 'completed'")
    return completed_sales.groupBy(
        "clean_region", year_month("sale_date").alias("sale_ym")
    ).agg(
        expr("count(*) AS sale_rows"),
        expr(f"try_cast({integer_sum_sql('amount')} AS BIGINT) AS revenue"),
        expr(
            f"try_cast({integer_sum_sql('amount_after_discount')} AS BIGINT) AS net_revenue"
        ),
        expr("count_if(amount < 0) AS conflict_rows"),
    )
