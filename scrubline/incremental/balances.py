"""Daily stock balances, restated when late-arriving or backdated movements are loaded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scrubline.functions.exact import ExactNumber
from scrubline.incremental.deliveries import apply_delivery, seen_rows
from scrubline.ledger.balances import (
    BALANCE,
    CHANGE,
    SIGNED_QUANTITY,
    get_current_stock,
)
from scrubline.plans.catalog import plan
from scrubline.plans.supply_chain import clean_movements
from scrubline.rules.links import ParentKeyCache, check_link
from scrubline.sources.inputs import InputFolder
from scrubline.sources.journal import Journal, Lookup
from scrubline.sources.storage import stage
from scrubline.sources.tables import (
    INVENTORY,
    MOVEMENT_PURCHASE_FK,
    MOVEMENTS,
    PURCHASES,
)

_DAILY_KEY = ("item_id", "movement_date")

# Each item has at most one row per day regardless of movement volume, so this window needs no skew handling.
_LATER_DAYS_WINDOW = "PARTITION BY item_id ORDER BY movement_date DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Books:
    """Reference data for processing movements: current stock per item, purchase order ids and value aliases."""

    stock: DataFrame
    purchases: ParentKeyCache
    aliases: DataFrame

    @classmethod
    def of(cls, inputs: InputFolder) -> Books:
        """Load reference data from a folder of raw tables."""
        stock_df = stage(get_current_stock(plan(inputs, INVENTORY).clean()), "stock")
        return cls(
            stock_df, ParentKeyCache(PURCHASES, inputs.raw(PURCHASES)), inputs.aliases
        )


class DailyBalances:
    """Daily movement count, net change and closing balance per stocked item, stored in the ``target`` folder.

    Balances are computed backwards from the recorded stock, so a new movement changes all earlier balances for its
    item. Items in a delivery are recomputed from their stored daily aggregates; other items and previously loaded
    movements are not reprocessed.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        lookups = {"days": Lookup("item_id", near="item_id"), **seen_rows(MOVEMENTS)}
        self._journal = Journal(
            spark, target, {"days": _get_latest_daily_records}, lookups
        )

    def apply(self, delivery_id: str, raw_df: DataFrame, reference_data: Books) -> bool:
        """Merge a delivery of stock movements, skipping it if it was already applied."""
        return apply_delivery(
            self._journal,
            delivery_id,
            MOVEMENTS,
            raw_df,
            partial(self._restate, reference_data),
        )

    def balances(self) -> DataFrame:
        """Return balances as of the latest delivery. Undated movements affect balances but have no output row."""
        dated_df = self._journal.read("days").filter("movement_date IS NOT NULL")
        return dated_df.selectExpr(
            *_DAILY_KEY,
            "movement_rows",
            f"{CHANGE.double} AS net_qty",
            "closing_balance",
        )

    def _restate(
        self, reference_data: Books, new_rows: DataFrame, delivery_no: int
    ) -> Mapping[str, DataFrame]:
        cleaning_plan = clean_movements(
            new_rows, reference_data.aliases, remaining=new_rows
        )
        checked_df = (
            cleaning_plan.apply(
                check_link, MOVEMENT_PURCHASE_FK, reference_data.purchases
            )
            .set(signed_qty=SIGNED_QUANTITY)
            .rows
        )
        movements_df = checked_df.select(
            *_DAILY_KEY,
            expr("1L AS movement_rows"),
            *ExactNumber.of("signed_qty").columns("change"),
        )
        if delivery_no:
            movements_df = movements_df.unionByName(
                self._journal.read("days", matching=new_rows).select(
                    *movements_df.columns
                )
            )
        agg_exprs = [
            expr("sum(movement_rows) AS movement_rows"),
            *CHANGE.summed().columns("change"),
        ]
        daily_df = movements_df.groupBy(*_DAILY_KEY).agg(*agg_exprs)
        closing_balance = ExactNumber("stock_qty") - CHANGE.each(
            f"ifnull(sum({{}}) OVER ({_LATER_DAYS_WINDOW}), 0)"
        )
        restated_df = (
            daily_df.join(reference_data.stock, "item_id")
            .select("*", *closing_balance.columns("balance"))
            .selectExpr(
                *daily_df.columns,
                f"{BALANCE.double} AS closing_balance",
                f"{delivery_no} AS delivery_no",
            )
        )
        return {"days": restated_df}


def _get_latest_daily_records(days: DataFrame) -> DataFrame:
    value_columns = (column for column in days.columns if column not in _DAILY_KEY)
    return days.groupBy(*_DAILY_KEY).agg(
        *(
            expr(f"max_by({column}, delivery_no) AS {column}")
            for column in value_columns
        )
    )
