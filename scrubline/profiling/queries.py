"""Profiling queries over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scrubline.profiling import columns, duplicates, estimates, orphans
from scrubline.profiling.cells import RawTables
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import (
    ALL_TABLES,
    CUSTOMERS,
    EMPLOYEES,
    FOREIGN_KEYS,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SHOP_TABLES,
    SUPPLIERS,
    SUPPLY_CHAIN_TABLES,
    Table,
)

CATEGORY_COLUMNS = {
    SALES: ("region", "salesperson"),
    EMPLOYEES: ("gender", "education"),
    CUSTOMERS: ("membership_tier",),
    PRODUCTS: ("status",),
    ORDERS: ("currency",),
    SUPPLIERS: ("payment_terms", "is_active"),
    PURCHASES: ("status",),
    MOVEMENTS: ("movement_type",),
}
AMOUNT_COLUMNS = {
    SALES: ("amount",),
    ORDERS: ("unit_price_vnd", "total_amount"),
    PURCHASES: PURCHASES.numbers,
    MOVEMENTS: MOVEMENTS.numbers,
}
KEY_COLUMNS = {
    ORDERS: ("customer_id", "product_id"),
    PURCHASES: ("supplier_id", "item_id"),
    MOVEMENTS: ("item_id",),
}


def profile_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each raw table's dimensions, inferred column types and first few values."""
    return columns.summarize_columns(_raw(spark, source, ALL_TABLES))


def profile_missing(spark: SparkSession, source: str) -> DataFrame:
    """Count null and blank values per column."""
    return columns.count_missing_cells(_raw(spark, source, ALL_TABLES))


def profile_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return columns.compute_numeric_statistics(
        _raw(spark, source, [table for table in ALL_TABLES if table.numbers])
    )


def profile_text(spark: SparkSession, source: str) -> DataFrame:
    """Compute the non-null count, exact distinct count and mode of each column."""
    return columns.compute_text_statistics(_raw(spark, source, ALL_TABLES))


def profile_date_formats(spark: SparkSession, source: str) -> DataFrame:
    """Count values per format in each date column."""
    return columns.count_date_formats(
        _raw(spark, source, [table for table in ALL_TABLES if table.dates])
    )


def profile_spellings(spark: SparkSession, source: str) -> DataFrame:
    """List the spellings in the categorical columns to show which are missing from the alias table."""
    inputs = InputFolder(spark, source)
    return columns.spellings(
        inputs.raw_tables(CATEGORY_COLUMNS), CATEGORY_COLUMNS, inputs.aliases
    )


def profile_unreadable_cells(spark: SparkSession, source: str) -> DataFrame:
    """List the raw values in numeric and date columns that fail to parse, with their counts."""
    return columns.find_unparseable_values(
        _raw(
            spark,
            source,
            [table for table in ALL_TABLES if table.numbers + table.dates],
        )
    )


def profile_distinct_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of each column, for tables where exact counts are too expensive."""
    return estimates.estimate_distinct_counts(_raw(spark, source, ALL_TABLES))


def profile_quartiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of the monetary and quantity columns in the transaction tables."""
    return estimates.estimate_quartiles(
        _raw(spark, source, AMOUNT_COLUMNS), AMOUNT_COLUMNS
    )


def profile_frequent_keys_approx(spark: SparkSession, source: str) -> DataFrame:
    """Find the customers, products, suppliers and items that account for at least 1% of a transaction table."""
    return estimates.find_heavy_hitters(_raw(spark, source, KEY_COLUMNS), KEY_COLUMNS)


def duplicate_census(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicates in each raw table, by full row and by id."""
    return duplicates.count_duplicates(_raw(spark, source, ALL_TABLES))


def id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find conflicting values among rows that share an id, where deduplicating by id loses information."""
    return duplicates.find_conflicting_ids(_raw(spark, source, ALL_TABLES))


def orphan_census(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw rows that violate each foreign key."""
    return orphans.count_orphans(
        _raw(spark, source, SHOP_TABLES + SUPPLY_CHAIN_TABLES), FOREIGN_KEYS
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the keys missing from master tables so that data owners can add or correct them."""
    return orphans.find_missing_keys(
        _raw(spark, source, SHOP_TABLES + SUPPLY_CHAIN_TABLES), FOREIGN_KEYS
    )


def _raw(spark: SparkSession, source: str, tables: Iterable[Table]) -> RawTables:
    return InputFolder(spark, source).raw_tables(tables)
