"""Revenue and distinct buyer counts for the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, lit, when

from scrubline.functions.dates import year_month
from scrubline.functions.numbers import integer_sum_sql
from scrubline.labels import UNKNOWN
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.joins import even_join
from scrubline.sources.tables import ROW_NUMBER_COL

# Flags that mark an order's amount as unreliable.
REVENUE_EXCLUSION_FLAGS = ("PRICE_INVALID", "PRICE_OUTLIER", "CURRENCY_UNKNOWN")

# Each dimension's letter code in the ``level`` column, and the placeholder for a rolled-up dimension.
DIMENSIONS = {"order_ym": "m", "category": "c", "membership_tier": "t"}
ROLLUP_MARKER = "*"


def build_revenue_cube(
    orders: DataFrame, order_flags: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, exact distinct buyers and revenue by month, category and tier, with subtotals at every ``level``.

    Orders with a flag in ``REVENUE_EXCLUSION_FLAGS`` are counted, but their amounts are reported separately from revenue.
    Product and customer attributes come from the last cleaned row per key, and null dimensions become ``UNKNOWN``.

    Each buyer has one tier, so buyer counts are additive across tiers. Only four grouping sets need to deduplicate
    buyers; the other four are rolled up from them.
    """
    flagged_orders = (
        order_flags.filter(col("flag_type").isin(*REVENUE_EXCLUSION_FLAGS))
        .groupBy(ROW_NUMBER_COL)
        .agg(lit(True).alias("doubtful"))
    )
    categories = last_per_key(products, "product_id", ["category"])
    tiers = last_per_key(customers, "customer_id", ["membership_tier"])
    enriched = orders.join(flagged_orders, ROW_NUMBER_COL, "left").withColumn(
        "order_ym", year_month("order_date")
    )
    enriched = even_join(enriched, categories, ["product_id"], census=orders)
    enriched = even_join(enriched, tiers, ["customer_id"], census=orders).fillna(
        UNKNOWN, list(DIMENSIONS)
    )

    month, category, tier = DIMENSIONS
    buyer_grouping_sets = [
        [*dims, tier, "customer_id"]
        for dims in ([month, category], [month], [category], [])
    ]
    per_buyer = enriched.groupingSets(buyer_grouping_sets, *buyer_grouping_sets[0]).agg(
        expr("count(*) AS order_rows"),
        expr(f"{integer_sum_sql('IF(doubtful, 0, amount_after_discount)')} AS revenue"),
        expr("count(doubtful) AS doubtful_rows"),
        expr(
            f"{integer_sum_sql('IF(doubtful, amount_after_discount, 0)')} AS doubtful_amount"
        ),
    )
    measures = {
        "order_rows": "sum(order_rows)",
        "buyers": "count(customer_id)",
        "revenue": "try_cast(sum(revenue) AS BIGINT)",
        "doubtful_rows": "sum(doubtful_rows)",
        "doubtful_amount": "try_cast(sum(doubtful_amount) AS BIGINT)",
    }
    cube = per_buyer.groupingSets(
        [list(DIMENSIONS), [month, category]], *DIMENSIONS
    ).agg(*(expr(measure).alias(name) for name, measure in measures.items()))
    level_code = concat_ws(
        "", *(when(isnotnull(name), code) for name, code in DIMENSIONS.items())
    )
    level = when(level_code != "", level_code).otherwise("all").alias("level")
    return cube.select(level, *DIMENSIONS, *measures).fillna(
        ROLLUP_MARKER, list(DIMENSIONS)
    )
