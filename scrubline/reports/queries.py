"""Entry points that build a single report from a folder of raw tables. Each cleans only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.ledger.queries import REPORTING_YEAR
from scrubline.matching.suppliers import SupplierMatcher
from scrubline.operators.cleaning import CleaningPlan
from scrubline.plans.catalog import clean_tables
from scrubline.plans.staff import salary
from scrubline.reports import (
    follow_up,
    headline,
    inventory,
    movements,
    procurement,
    sales,
    staff,
    suppliers,
)
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import (
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    Table,
)


def purchase_orders_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned purchase orders enriched with supplier details, item category, order month and lead time."""
    inputs = InputFolder(spark, source)
    enriched = procurement.enrich_purchases(
        *clean_tables(inputs, PURCHASES, SUPPLIERS, INVENTORY), inputs.raw(PURCHASES)
    )
    return enriched.selectExpr(*procurement.ENRICHED_COLUMNS)


def top_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 suppliers by spend, with their cumulative share of total spend."""
    return suppliers.largest(
        suppliers.aggregate_spend_by_name(
            *_load_clean_tables(spark, source, PURCHASES, SUPPLIERS)
        )
    )


def top_supplier_cancel_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return order status counts and cancellation rates for the top 10 suppliers, flagging rates above 30%."""
    return suppliers.compute_cancel_rates(
        suppliers.aggregate_spend_by_name(
            *_load_clean_tables(spark, source, PURCHASES, SUPPLIERS)
        )
    )


def payment_terms_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of payment terms across suppliers."""
    return suppliers.summarize_payment_terms(
        *_load_clean_tables(spark, source, SUPPLIERS)
    )


def po_value_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Return spend by supplier city."""
    return suppliers.aggregate_spend_by_city(
        *_load_clean_tables(spark, source, PURCHASES, SUPPLIERS)
    )


def consolidated_supplier_spend(spark: SparkSession, source: str) -> DataFrame:
    """Return spend per deduplicated supplier, merging records with near-identical names."""
    purchases, supplier_records = _load_clean_tables(
        spark, source, PURCHASES, SUPPLIERS
    )
    return suppliers.aggregate_spend_by_cluster(
        purchases, SupplierMatcher(supplier_records).clusters()
    )


def monthly_po_value(spark: SparkSession, source: str) -> DataFrame:
    """Return spend per month and the mean across months, excluding cancelled orders."""
    return procurement.compute_monthly_spend(
        *_load_clean_tables(spark, source, PURCHASES)
    )


def monthly_category_po_value(spark: SparkSession, source: str) -> DataFrame:
    """Return spend for every combination of month and item category."""
    purchases, items = _load_clean_tables(spark, source, PURCHASES, INVENTORY)
    return procurement.compute_monthly_spend_by_category(
        purchases, inventory.get_item_categories(items)
    )


def lead_time_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of lead times with 20 equal-width bins."""
    return procurement.build_lead_time_histogram(
        *_load_clean_tables(spark, source, PURCHASES)
    )


def lead_time_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and median lead time and the percentage over three weeks, excluding cancelled orders."""
    (purchases,) = _load_clean_tables(spark, source, PURCHASES)
    return procurement.summarize_lead_times(purchases.filter(procurement.NOT_CANCELLED))


def lead_time_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and standard deviation of lead times per item category."""
    purchases, items = _load_clean_tables(spark, source, PURCHASES, INVENTORY)
    return procurement.summarize_lead_times_by_category(
        purchases, inventory.get_item_categories(items)
    )


def po_receipt_match(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile purchase orders with their receipts and returns to find short, excess and late deliveries."""
    return procurement.match_receipts(
        *_load_clean_tables(spark, source, PURCHASES, MOVEMENTS)
    )


def inventory_health_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return stock value and reorder counts per item category."""
    return inventory.summarize_inventory_by_category(
        *_load_clean_tables(spark, source, INVENTORY)
    )


def top_inventory_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 15 inventory records by stock value."""
    return inventory.get_top_items_by_value(
        *_load_clean_tables(spark, source, INVENTORY)
    )


def quantity_by_movement_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the total quantity per movement type."""
    return movements.summarize_by_movement_type(
        movements.to_movement_flows(*_load_clean_tables(spark, source, MOVEMENTS))
    )


def movement_type_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return movement counts for every combination of movement type and item category."""
    stock_movements, items = _load_clean_tables(spark, source, MOVEMENTS, INVENTORY)
    return movements.count_by_type_and_category(
        movements.to_movement_flows(stock_movements),
        inventory.get_item_categories(items),
    )


def monthly_net_flow(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly inbound and outbound quantities and the net change in stock."""
    return movements.compute_monthly_net_flow(
        movements.to_movement_flows(*_load_clean_tables(spark, source, MOVEMENTS))
    )


def top_outbound_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 15 items by outbound quantity, with name and category."""
    stock_movements, items = _load_clean_tables(spark, source, MOVEMENTS, INVENTORY)
    return movements.get_top_issued_items(
        movements.to_movement_flows(stock_movements), items
    )


def return_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute returned quantity as a percentage of received quantity per item category."""
    stock_movements, items = _load_clean_tables(spark, source, MOVEMENTS, INVENTORY)
    return movements.compute_return_rates(
        movements.to_movement_flows(stock_movements),
        inventory.get_item_categories(items),
    )


def supply_chain_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Return the item categories to prioritize: highest stock value, most items to reorder and most long-lead orders."""
    purchases, items = _load_clean_tables(spark, source, PURCHASES, INVENTORY)
    return headline.build_recommendations(
        purchases, items, inventory.get_item_categories(items)
    )


def reorder_list(spark: SparkSession, source: str) -> DataFrame:
    """Return the items to reorder, with their supplier and a suggested quantity net of open purchase orders."""
    return follow_up.build_reorder_report(
        *_load_clean_tables(spark, source, INVENTORY, PURCHASES, SUPPLIERS)
    )


def supplier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return each supplier's cancellation rate and the percentages of deliveries in full, on time and with returns."""
    return follow_up.build_supplier_scorecard(
        *_load_clean_tables(spark, source, PURCHASES, MOVEMENTS)
    )


def item_supply_risk(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each item's lead times, days of cover at its reorder point and supplier concentration."""
    return follow_up.assess_supply_risks(
        *_load_clean_tables(spark, source, INVENTORY, PURCHASES, MOVEMENTS), year
    )


def sales_revenue_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per region from completed sales."""
    return sales.compute_revenue_by_region(*_load_clean_tables(spark, source, SALES))


def salary_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag salary outliers using each department's IQR fences, with a capped value for use in averages."""
    raw_employees = InputFolder(spark, source).raw(EMPLOYEES)
    return staff.flag_salary_outliers(
        CleaningPlan.of(EMPLOYEES, raw_employees).apply(salary).rows
    )


def _load_clean_tables(
    spark: SparkSession, source: str, *tables: Table
) -> list[DataFrame]:
    return clean_tables(InputFolder(spark, source), *tables)
