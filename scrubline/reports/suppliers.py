"""Supplier spend and payment terms reports. Cancelled orders are included unless a report states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from scrubline.functions.numbers import percent_sql, integer_sum_sql
from scrubline.functions.text import quoted_list
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.frames import top_n
from scrubline.operators.running import with_rank
from scrubline.sources.storage import stage

TOP_SUPPLIER_COUNT = 10
STATUSES = ("pending", "approved", "received", "cancelled")
CANCEL_THRESHOLD_PCT = 30

_PO_VALUE = "try_cast(spend AS BIGINT) AS po_value"


def aggregate_spend_by_name(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate ``spend`` and order counts per status by supplier name. Unknown suppliers are grouped under null."""
    count_exprs = {status: f"count_if(status = '{status}')" for status in STATUSES}
    count_exprs["other_status"] = f"count_if(status NOT IN ({quoted_list(STATUSES)}))"
    by_id = _aggregate_spend_by_id(
        purchases, *(f"{sql} AS {name}" for name, sql in count_exprs.items())
    )
    with_names = by_id.join(
        last_per_key(suppliers, "supplier_id", ["supplier_name"]), "supplier_id", "left"
    )
    return stage(
        with_names.groupBy("supplier_name").agg(
            *(expr(f"sum({c}) AS {c}") for c in ["spend", *count_exprs])
        ),
        "spend",
    )


def largest(spend: DataFrame, limit: int = TOP_SUPPLIER_COUNT) -> DataFrame:
    """Return the top suppliers from :func:`aggregate_spend_by_name` with their cumulative share of total spend."""
    top_suppliers = _get_top_suppliers(spend, limit).withColumn(
        "all_spend", spend.selectExpr("sum(spend)").scalar()
    )
    share_expr = percent_sql("sum(spend) OVER (ORDER BY place)", "all_spend")
    return top_suppliers.selectExpr(
        "place", "supplier_name", _PO_VALUE, f"{share_expr} AS cumulative_pct"
    )


def compute_cancel_rates(
    spend: DataFrame, limit: int = TOP_SUPPLIER_COUNT
) -> DataFrame:
    """Return status counts and cancellation rates for the top suppliers from :func:`aggregate_spend_by_name`."""
    count_cols = [*STATUSES, "other_status"]
    top_suppliers = (
        _get_top_suppliers(spend, limit)
        .withColumn("orders", expr(" + ".join(count_cols)))
        .filter("orders > 0")
    )
    return top_suppliers.selectExpr(
        "supplier_name",
        *count_cols,
        f"{percent_sql('cancelled', 'orders')} AS cancel_pct",
        f"100 * cancelled > {CANCEL_THRESHOLD_PCT} * orders AS above_threshold",
    )


def summarize_payment_terms(suppliers: DataFrame) -> DataFrame:
    """Return the count and percentage of supplier rows per payment term."""
    counts = (
        suppliers.filter("payment_terms IS NOT NULL").groupBy("payment_terms").count()
    )
    return counts.withColumn(
        "total", counts.selectExpr("sum(count)").scalar()
    ).selectExpr(
        "payment_terms",
        "count AS supplier_rows",
        f"{percent_sql('count', 'total')} AS share_pct",
    )


def aggregate_spend_by_city(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate and rank spend by supplier city."""
    cities = last_per_key(suppliers, "supplier_id", ["city"]).filter("city IS NOT NULL")
    spend = (
        _aggregate_spend_by_id(purchases)
        .join(cities, "supplier_id")
        .groupBy("city")
        .agg(expr("sum(spend) AS spend"))
    )
    ranked = with_rank(spend, [], [desc("spend"), "city"], "place")
    return ranked.selectExpr("city", _PO_VALUE, "int(place) AS place")


def aggregate_spend_by_cluster(purchases: DataFrame, clusters: DataFrame) -> DataFrame:
    """Aggregate spend per cluster of fuzzy-matched suppliers, consolidating totals split across duplicate records."""
    master_lookup = last_per_key(clusters, "supplier_id", ["master_row", "master_name"])
    by_id = _aggregate_spend_by_id(purchases, "count(*) AS po_rows").join(
        master_lookup, "supplier_id", "left"
    )
    totals = by_id.groupBy("master_row", "master_name").agg(
        expr("count(*) AS supplier_ids"),
        expr("sum(po_rows) AS po_rows"),
        expr("sum(spend) AS spend"),
    )
    totals = stage(totals, "spend")
    matched = totals.filter("master_row IS NOT NULL").withColumn(
        "all_spend", totals.selectExpr("sum(spend)").scalar()
    )
    share_expr = f"{percent_sql('spend', 'all_spend')} AS share_pct"
    return matched.selectExpr(
        "master_row", "master_name", "supplier_ids", "po_rows", _PO_VALUE, share_expr
    )


def _aggregate_spend_by_id(purchases: DataFrame, *extra_aggs: str) -> DataFrame:
    return purchases.groupBy("supplier_id").agg(
        *map(expr, [f"{integer_sum_sql('total_amount')} AS spend", *extra_aggs])
    )


def _get_top_suppliers(spend: DataFrame, limit: int) -> DataFrame:
    return top_n(
        spend.filter("supplier_name IS NOT NULL"), limit, desc("spend"), "supplier_name"
    )
