"""Incremental upserts that keep the latest version of each purchase order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scrubline.incremental.deliveries import apply_delivery, seen_rows
from scrubline.operators.dedupe import DUPLICATE_COUNT_COL
from scrubline.plans.supply_chain import clean_purchases
from scrubline.sources.journal import Journal
from scrubline.sources.tables import PURCHASES, ROW_NUMBER_COL


class LatestPurchases:
    """A table with one clean row per purchase order, stored in the ``target`` folder."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._journal = Journal(
            spark, target, {"orders": _get_latest_versions}, seen_rows(PURCHASES)
        )

    def apply(self, delivery_id: str, raw_df: DataFrame) -> bool:
        """Upsert a delivery unless already applied. New ids are inserted; later versions replace the entire row."""
        return apply_delivery(
            self._journal, delivery_id, PURCHASES, raw_df, _build_upserts
        )

    def orders(self) -> DataFrame:
        """Return the latest version of each order with its version count."""
        return self._journal.read("orders").drop("delivery_no")

    def quarantine(self) -> DataFrame:
        """Return the raw rows that could not be merged because ``po_id`` is null."""
        return self._journal.read("quarantine")


def _build_upserts(new_rows: DataFrame, delivery_no: int) -> Mapping[str, DataFrame]:
    clean_df = clean_purchases(new_rows, remaining=new_rows).clean()
    versions = clean_df.filter("po_id IS NOT NULL").selectExpr(
        "*", f"{delivery_no} AS delivery_no", "1L AS versions"
    )
    return {
        "orders": _get_latest_versions(versions),
        "quarantine": new_rows.filter("po_id IS NULL").drop(DUPLICATE_COUNT_COL),
    }


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep each order's latest version by delivery, then row number, since row numbers restart in CSV deliveries."""
    struct_fields = ", ".join([*PURCHASES.clean_types, "delivery_no"])
    latest = expr(
        f"max_by(struct({struct_fields}), struct(delivery_no, {ROW_NUMBER_COL})) AS latest"
    )
    return (
        versions.groupBy("po_id")
        .agg(latest, expr("sum(versions) AS versions"))
        .select("latest.*", "versions")
    )
