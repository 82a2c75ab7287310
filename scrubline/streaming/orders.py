"""Clean a stream of shop orders using the same plan as the batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrubline.plans.shop import clean_orders
from scrubline.rules.links import ParentKeyCache, check_links
from scrubline.sources.journal import Journal
from scrubline.sources.tables import CUSTOMERS, ORDERS, PRODUCTS
from scrubline.streaming.arrivals import Changes, Inbox, start_deduplicated_stream


class OrderStream:
    """Maintains clean orders, their audit log and their flags in the ``target`` directory."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._journal = Journal(spark, target)

    def start(
        self, source: Inbox, customers_df: DataFrame, products_df: DataFrame
    ) -> StreamingQuery:
        """Start or resume the streaming query, validating foreign keys against ``customers_df`` and ``products_df``."""
        parent_keys = {
            CUSTOMERS: ParentKeyCache(CUSTOMERS, customers_df),
            PRODUCTS: ParentKeyCache(PRODUCTS, products_df),
        }

        def compute_changes(raw_df: DataFrame, new_df: DataFrame) -> Changes:
            plan = clean_orders(raw_df, new_df).apply(check_links, parent_keys).staged()
            return {
                ORDERS.clean_name: plan.clean(count_flags_as="flag_entries"),
                "audit_log": plan.audit_log(),
                "flags": plan.flags(),
            }

        return start_deduplicated_stream(source, self._journal, compute_changes)

    def clean(self) -> DataFrame:
        """Return the clean orders committed so far, each with its flag count."""
        return self._journal.read(ORDERS.clean_name)

    def audit_log(self) -> DataFrame:
        """Return the audit log entries committed so far, including those for dropped duplicates."""
        return self._journal.read("audit_log")

    def flags(self) -> DataFrame:
        """Return the flags committed so far."""
        return self._journal.read("flags")
