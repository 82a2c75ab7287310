"""Streaming totals and data quality metrics for stock movements, with no cutoff for late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, ifnull, lit
from pyspark.sql.streaming import StreamingQuery

from scrubline.functions.dates import year_month
from scrubline.functions.exact import ExactNumber
from scrubline.functions.numbers import percent_sql
from scrubline.labels import UNKNOWN_MONTH
from scrubline.plans.supply_chain import clean_movements
from scrubline.rules.links import ParentKeyCache, check_links
from scrubline.sources.journal import Journal, Merge
from scrubline.sources.tables import (
    INVENTORY,
    MOVEMENT_ITEM_FK,
    MOVEMENT_PURCHASE_FK,
    PURCHASES,
)
from scrubline.streaming.arrivals import (
    Changes,
    Inbox,
    start_stream,
    start_deduplicated_stream,
)

_MOVEMENT_TYPES = ("IN", "RETURN", "OUT", "ADJUSTMENT")

# Maps each defect metric to the intermediate boolean column that marks it in the movement cleaning plan.
_DEFECT_CONDITIONS = {
    "unknown_type": "unknown_type",
    "orphan_item": MOVEMENT_ITEM_FK.marker,
    "orphan_po": MOVEMENT_PURCHASE_FK.marker,
    "wrong_sign": "wrong_sign",
}


class ItemFlowStream:
    """Maintains deduplicated movement counts and quantities per item and month in the ``target`` directory."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._journal = Journal(
            spark, target, {"totals": _make_sum_merge(["item_id", "movement_ym"])}
        )

    def start(self, source: Inbox, aliases_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query."""

        def compute_changes(raw_df: DataFrame, new_df: DataFrame) -> Changes:
            movements_df = (
                clean_movements(raw_df, aliases_df, new_df)
                .clean()
                .filter("item_id IS NOT NULL")
            )
            by_item_month = movements_df.groupBy("item_id", _month())
            sum_exprs = (
                ExactNumber.of("quantity")
                .summed(f"movement_type = '{movement_type}'")
                .columns(movement_type.lower())
                for movement_type in _MOVEMENT_TYPES
            )
            return {
                "totals": by_item_month.agg(
                    expr("count(*) AS movement_rows"), *chain.from_iterable(sum_exprs)
                )
            }

        return start_deduplicated_stream(source, self._journal, compute_changes)

    def totals(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        quantity_exprs = (
            f"{ExactNumber.named(movement_type.lower()).double} AS {movement_type.lower()}_qty"
            for movement_type in _MOVEMENT_TYPES
        )
        return self._journal.read("totals").selectExpr(
            "item_id", "movement_ym", "movement_rows", *quantity_exprs
        )


class QualityStream:
    """Maintains movement defect counts per warehouse and month in the ``target`` directory. Duplicates are included."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        # The table is small, so write a full snapshot on every batch.
        self._journal = Journal(
            spark,
            target,
            {"counts": _make_sum_merge(["warehouse", "movement_ym"])},
            compact_every=1,
        )

    def start(
        self,
        source: Inbox,
        aliases_df: DataFrame,
        inventory_df: DataFrame,
        purchases_df: DataFrame,
    ) -> StreamingQuery:
        """Start or resume the streaming query, validating foreign keys against ``inventory_df`` and ``purchases_df``."""
        parent_keys = {
            INVENTORY: ParentKeyCache(INVENTORY, inventory_df),
            PURCHASES: ParentKeyCache(PURCHASES, purchases_df),
        }

        def compute_changes(raw_df: DataFrame) -> Changes:
            plan = clean_movements(raw_df, aliases_df, raw_df).apply(
                check_links, parent_keys
            )
            counts_df = plan.rows.groupBy("warehouse", _month()).agg(
                expr("count(*) AS raw_rows"),
                *(
                    expr(f"count_if({condition}) AS {metric}")
                    for metric, condition in _DEFECT_CONDITIONS.items()
                ),
                expr(
                    f"count_if({' OR '.join(_DEFECT_CONDITIONS.values())}) AS flagged_rows"
                ),
            )
            return {"counts": counts_df}

        return start_stream(source, self._journal, compute_changes)

    def counts(self) -> DataFrame:
        """Return the counts as of the last committed batch, plus the percentage of rows with any defect."""
        flagged_pct_expr = f"{percent_sql('flagged_rows', 'raw_rows')} AS flagged_pct"
        return self._journal.read("counts").selectExpr(
            "warehouse",
            "movement_ym",
            "raw_rows",
            *_DEFECT_CONDITIONS,
            flagged_pct_expr,
        )


def _month() -> Column:
    return ifnull(year_month("movement_date"), lit(UNKNOWN_MONTH)).alias("movement_ym")


def _make_sum_merge(group_keys: Sequence[str]) -> Merge:
    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"CAST(sum({column}) AS {dtype}) AS {column}"
            for column, dtype in df.dtypes
            if column not in group_keys
        )
        return df.groupBy(*group_keys).agg(*map(expr, sum_exprs))

    return merge
