"""Procurement reports: monthly spend, lead times and receipt matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from scrubline.functions.dates import year_month
from scrubline.functions.exact import ExactNumber
from scrubline.functions.numbers import percent_sql, rounded_ratio_sql, integer_sum_sql
from scrubline.operators.dedupe import last_per_key
from scrubline.operators.frames import fill_pivot_grid, with_column_evaluated_once
from scrubline.operators.joins import even_join
from scrubline.reports.inventory import get_item_categories
from scrubline.sources.tables import ROW_NUMBER_COL

# Inclusive bounds. Lead times outside this range indicate incorrect dates.
VALID_LEAD_DAYS_RANGE = (1, 59)
LONG_LEAD_DAYS = 21
HISTOGRAM_BINS = 20

VALID_LEAD_TIME_CONDITION = (
    f"lead_time_days BETWEEN {VALID_LEAD_DAYS_RANGE[0]} AND {VALID_LEAD_DAYS_RANGE[1]}"
)
NOT_CANCELLED = "status IS DISTINCT FROM 'cancelled'"
SUPPLIER_DETAILS = ("supplier_name", "city", "payment_terms")
ENRICHED_COLUMNS = (
    ROW_NUMBER_COL,
    "po_id",
    "supplier_id",
    "item_id",
    "order_date",
    "status",
    "total_amount",
    "order_ym",
    "lead_time_days",
    *SUPPLIER_DETAILS,
    "category",
)


def with_order_month(purchases: DataFrame) -> DataFrame:
    """Add ``order_ym``, the year and month of the order date."""
    return with_column_evaluated_once(purchases, "order_ym", year_month("order_date"))


def with_lead_time(purchases: DataFrame) -> DataFrame:
    """Add ``lead_time_days``, the days from order to expected delivery."""
    return with_column_evaluated_once(
        purchases, "lead_time_days", datediff("expected_date", "order_date")
    )


def enrich_purchases(
    purchases: DataFrame,
    suppliers: DataFrame,
    inventory: DataFrame,
    raw_purchases: DataFrame | None = None,
) -> DataFrame:
    """Add order month, lead time, supplier details and item category without dropping or duplicating rows.

    If ``purchases`` is not materialized, pass ``raw_purchases`` to make detecting skewed join keys cheaper.
    """
    supplier_details = last_per_key(suppliers, "supplier_id", SUPPLIER_DETAILS)
    skew_source = purchases if raw_purchases is None else raw_purchases
    with_suppliers = even_join(
        with_order_month(with_lead_time(purchases)),
        supplier_details,
        ["supplier_id"],
        census=skew_source,
    )
    return even_join(
        with_suppliers, get_item_categories(inventory), ["item_id"], census=skew_source
    )


def compute_monthly_spend(purchases: DataFrame) -> DataFrame:
    """Compute spend per month and the mean across months, excluding cancelled orders."""
    monthly_spend = _aggregate_monthly_spend(purchases)
    return monthly_spend.withColumn(
        "mean", monthly_spend.selectExpr("double(sum(spend)) / count(*)").scalar()
    ).selectExpr(
        "order_ym",
        "try_cast(spend AS BIGINT) AS po_value",
        "mean AS mean_monthly_value",
    )


def compute_monthly_spend_by_category(
    purchases: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute spend for every combination of month and item category, excluding cancelled orders."""
    by_item = _aggregate_monthly_spend(purchases, "item_id").join(categories, "item_id")
    by_category = by_item.groupBy("order_ym", "category").agg(
        expr("try_cast(sum(spend) AS BIGINT) AS po_value")
    )
    return fill_pivot_grid(by_category, "order_ym", "category", "po_value")


def build_lead_time_histogram(
    purchases: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count valid lead times in equal-width bins from the minimum to the maximum, excluding cancelled orders."""
    lead_time_counts = (
        with_lead_time(purchases.filter(NOT_CANCELLED))
        .filter(VALID_LEAD_TIME_CONDITION)
        .groupBy("lead_time_days")
        .count()
    )
    # Collects one entry per distinct valid lead time. Bin edges use half-day units to keep all comparisons on integers.
    padding = "int(min(lead_time_days) = max(lead_time_days))"
    distribution = lead_time_counts.selectExpr(
        f"2 * min(lead_time_days) - {padding} AS low",
        f"2 * (max(lead_time_days) - min(lead_time_days) + {padding}) AS span",
        "collect_list(struct(lead_time_days, count)) AS days",
    )
    in_bin = (
        f"least((2 * day.lead_time_days - low) * {bins} DIV span + 1, {bins}) = bin_no"
    )
    return (
        distribution.filter("low IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
        .selectExpr(
            "bin_no",
            f"(low * {bins} + span * (bin_no - 1)) / {2 * bins} AS lower_days",
            f"(low * {bins} + span * bin_no) / {2 * bins} AS upper_days",
            f"aggregate(days, 0L, (total, day) -> total + IF({in_bin}, day.count, 0)) AS po_rows",
        )
    )


def summarize_lead_times(purchases: DataFrame) -> DataFrame:
    """Summarize valid lead times in one row: count, mean, exact median and percentage above ``LONG_LEAD_DAYS``."""
    long_lead_pct = percent_sql(
        f"count_if(lead_time_days > {LONG_LEAD_DAYS})", "count(*)"
    )
    # The exact median is cheap: it buffers a count per distinct value, and only a few dozen values are valid.
    return (
        with_lead_time(purchases)
        .filter(VALID_LEAD_TIME_CONDITION)
        .selectExpr(
            "count(*) AS po_rows",
            "avg(lead_time_days) AS mean_days",
            "median(lead_time_days) AS median_days",
            f"{long_lead_pct} AS long_lead_pct",
        )
    )


def summarize_lead_times_by_category(
    purchases: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the mean and sample standard deviation of valid lead times per item category, to one decimal place."""
    sum_exprs = {
        "n": "1",
        "total": "lead_time_days",
        "squares": "lead_time_days * lead_time_days",
    }
    valid_purchases = with_lead_time(purchases).filter(VALID_LEAD_TIME_CONDITION)
    by_item = valid_purchases.groupBy("item_id").agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items())
    )
    categories = by_item.join(categories, "item_id").groupBy("category")
    moments = categories.agg(
        *(expr(f"CAST(sum({name}) AS DECIMAL(18,0)) AS {name}") for name in sum_exprs)
    )
    # Estimate the square root to the nearest 0.05 in floating point, then pick the rounding direction with exact integers.
    variance = moments.selectExpr(
        "*", "n * squares - total * total AS spread", "nullif(n * (n - 1), 0) AS pairs"
    )
    approx_stddev = variance.withColumn(
        "twentieths", expr("bigint(rint(20 * sqrt(double(spread) / double(pairs))))")
    )
    return approx_stddev.selectExpr(
        "category",
        "bigint(n) AS po_rows",
        f"{rounded_ratio_sql('total', 'n', 1)} AS mean_days",
        "rint(twentieths / 2 + sign(400 * spread - twentieths * twentieths * pairs) / 4) / 10 AS std_days",
    )


def count_long_lead_times_by_category(
    purchases: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count purchases with a long lead time per item category, including lead times above the valid range."""
    long_lead_counts = (
        with_lead_time(purchases)
        .filter(f"lead_time_days > {LONG_LEAD_DAYS}")
        .groupBy("item_id")
        .count()
    )
    return (
        long_lead_counts.join(categories, "item_id")
        .groupBy("category")
        .agg(expr("sum(count) AS po_rows"))
    )


def match_receipts(
    purchases: DataFrame, movements: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Reconcile each purchase order's latest record with its receipts and returns, keeping the extra columns in ``also``."""
    is_receipt = "movement_type = 'IN'"
    quantity = ExactNumber.of("quantity")
    received = ExactNumber.named("received")
    movements_by_po = movements.groupBy(expr("reference_po AS po_id")).agg(
        expr(f"count_if({is_receipt}) AS receipts"),
        *quantity.summed(is_receipt).columns("received"),
        *quantity.summed("movement_type = 'RETURN'").columns("returned"),
        expr(f"max(movement_date) FILTER (WHERE {is_receipt}) AS last_receipt_date"),
    )
    orders = last_per_key(
        purchases, "po_id", [*also, "status", "quantity", "expected_date"]
    )
    quantity_diff = (received - ExactNumber("quantity")).double
    return orders.join(movements_by_po, "po_id", "left").selectExpr(
        "po_id",
        *also,
        "status",
        "quantity AS ordered_qty",
        "expected_date",
        "ifnull(receipts, 0) AS receipt_rows",
        f"ifnull({received.double}, 0) AS received_qty",
        f"ifnull({ExactNumber.named('returned').double}, 0) AS returned_qty",
        "last_receipt_date",
        "datediff(last_receipt_date, expected_date) AS days_late",
        f"IF(receipts > 0, elt(int(sign({quantity_diff})) + 2, 'short', 'complete', 'over'), 'none') AS outcome",
    )


def _aggregate_monthly_spend(purchases: DataFrame, *keys: str) -> DataFrame:
    orders = with_order_month(purchases.filter(NOT_CANCELLED)).filter(
        "order_ym IS NOT NULL"
    )
    return orders.groupBy("order_ym", *keys).agg(
        expr(f"{integer_sum_sql('total_amount')} AS spend")
    )
