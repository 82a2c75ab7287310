"""Standalone queries that compute audit logs, flags and validation results without publishing any table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scrubline.functions.numbers import percent_sql
from scrubline.jobs.cleaning import clean_with_all_flags
from scrubline.operators.expectations import enforce
from scrubline.operators.frames import union_all
from scrubline.plans.catalog import plan, validate
from scrubline.plans.staff import FLAG_LABELS, repair_records
from scrubline.session import map_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import (
    ALL_TABLES,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    PURCHASES,
    SALES,
    SHOP_TABLES,
    SUPPLIERS,
    SUPPLY_CHAIN_TABLES,
    Table,
)


def sales_audit_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales audit log: dropped rows, corrected values and suspicious amount/status combinations."""
    return _union_audit_logs(InputFolder(spark, source), [SALES]).drop("table_name")


def hr_audit_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the employee audit log: dropped rows, corrected values and invalid hire dates."""
    return _union_audit_logs(InputFolder(spark, source), [EMPLOYEES]).drop("table_name")


def ecommerce_audit_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the combined audit log for customers, products and orders."""
    return _union_audit_logs(InputFolder(spark, source), SHOP_TABLES)


def supply_chain_audit_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the combined audit log for suppliers, inventory, purchase orders and stock movements."""
    return _union_audit_logs(InputFolder(spark, source), SUPPLY_CHAIN_TABLES)


def hr_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return flags for employees whose age, salary, email address or hire date needs manual review."""
    inputs = InputFolder(spark, source)
    return repair_records(
        inputs.raw(EMPLOYEES), inputs.aliases, inputs.mail_domains
    ).flags(FLAG_LABELS)


def ecommerce_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return customer, product and order flags for suspicious contacts, prices, foreign keys, dates and addresses."""
    return _flags(InputFolder(spark, source), SHOP_TABLES)


def procurement_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return supplier, inventory and purchase flags: contacts, duplicates, foreign keys, limits, costs and dates."""
    return _flags(InputFolder(spark, source), [SUPPLIERS, INVENTORY, PURCHASES])


def movement_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return flags for movements with an unknown type, item or purchase order, a wrong sign or a negative balance."""
    return _flags(InputFolder(spark, source), [MOVEMENTS])


def expectation_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count failing rows per expectation for the nine clean tables. ``strict`` raises if an enforced check fails."""
    inputs = InputFolder(spark, source)
    report_df = union_all(
        map_concurrently(
            lambda table: validate(inputs, table, plan(inputs, table).clean()),
            ALL_TABLES,
        )
    )
    if not strict:
        return report_df
    results = report_df.collect()  # Safe to collect: one row per check.
    enforce(results)
    return spark.createDataFrame(results, report_df.schema)


def audit_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count audit log entries and flags by table and code, with the percentage of raw rows affected."""
    inputs = InputFolder(spark, source)

    def summarize(table: Table) -> DataFrame:
        raw_row_count = inputs.raw(table).selectExpr("count(*)").scalar()
        return (
            clean_with_all_flags(inputs, table)
            .totals()
            .withColumn("raw_rows", raw_row_count)
            .selectExpr(
                f"'{table.name}' AS table_name",
                "* EXCEPT (raw_rows)",
                f"{percent_sql('affected_rows', 'raw_rows')} AS affected_pct",
            )
        )

    return union_all(map_concurrently(summarize, ALL_TABLES))


def _union_audit_logs(inputs: InputFolder, tables: Iterable[Table]) -> DataFrame:
    return union_all(
        map_concurrently(lambda table: plan(inputs, table).audit_log(), tables)
    )


def _flags(inputs: InputFolder, tables: Iterable[Table]) -> DataFrame:
    return union_all(
        map_concurrently(
            lambda table: clean_with_all_flags(inputs, table).flags(), tables
        )
    )
