"""Ledger queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.ledger.balances import Ledger, month_end_balances
from scrubline.ledger.reconciliation import (
    SUMMARY_NAME,
    summarize_reconciliation,
    reconcile,
)
from scrubline.plans.catalog import plan
from scrubline.rules.links import check_link
from scrubline.session import run_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import short_lived_scratch
from scrubline.sources.tables import (
    INVENTORY,
    MOVEMENT_PURCHASE_FK,
    MOVEMENTS,
    PURCHASES,
)

REPORTING_YEAR = 2024


def ledger_running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each inventory item's balance after every movement, deriving the opening balance from current stock."""
    return Ledger(*_load_ledger_inputs(spark, source)).running_balance()


def inventory_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile every item's movements with its recorded stock, and write the summary ordered by item."""
    outputs = OutputFolder.beside(InputFolder(spark, source), target)
    with short_lived_scratch():
        return outputs.write(
            SUMMARY_NAME,
            reconcile(Ledger(*_load_ledger_inputs(spark, source))).orderBy("item_id"),
        )


def reconciliation_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the items that match their recorded stock, differ from it or had a negative balance."""
    return summarize_reconciliation(
        reconcile(Ledger(*_load_ledger_inputs(spark, source)))
    )


def negative_balance_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group consecutive negative balances into episodes, each with its first movement and recovery date."""
    return Ledger(*_load_ledger_inputs(spark, source)).shortfall_episodes()


def month_end_stock(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each item's stock balance and value at every month end of ``year``."""
    return month_end_balances(*_load_ledger_inputs(spark, source), year)


def _load_ledger_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Return the clean movements, with the purchase order foreign key checked, and the clean inventory."""
    inputs = InputFolder(spark, source)
    movements_plan, inventory_plan, purchases_df = run_concurrently(
        [
            lambda: plan(inputs, MOVEMENTS),
            lambda: plan(inputs, INVENTORY),
            lambda: inputs.raw(PURCHASES),
        ]
    )
    return (
        movements_plan.apply(check_link, MOVEMENT_PURCHASE_FK, purchases_df).rows,
        inventory_plan.clean(),
    )
