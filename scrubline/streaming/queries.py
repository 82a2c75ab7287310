"""Backfill queries that replay a raw table through a stream in micro-batches and return the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.sources.inputs import InputFolder
from scrubline.sources.storage import scratch
from scrubline.sources.tables import (
    CUSTOMERS,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    ROW_NUMBER_COL,
    SHOP_TABLES,
)
from scrubline.streaming.arrivals import Inbox
from scrubline.streaming.movements import ItemFlowStream, QualityStream
from scrubline.streaming.orders import OrderStream


def stream_orders_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean shop orders as a stream, deduplicating across batches, and return them with their flag counts."""
    raw_dfs = InputFolder(spark, input_dir).raw_tables(SHOP_TABLES)
    stream = OrderStream(spark, scratch(spark, "orders").uri)
    stream.start(
        Inbox.backfill(ORDERS, raw_dfs[ORDERS]), raw_dfs[CUSTOMERS], raw_dfs[PRODUCTS]
    ).awaitTermination()
    # Drop the row number, because which duplicate is retained depends on arrival order.
    return stream.clean().drop(ROW_NUMBER_COL)


def stream_item_monthly_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly totals per item from a stream of stock movements."""
    inputs = InputFolder(spark, input_dir)
    stream = ItemFlowStream(spark, scratch(spark, "flow").uri)
    stream.start(
        Inbox.backfill(MOVEMENTS, inputs.raw(MOVEMENTS)), inputs.aliases
    ).awaitTermination()
    return stream.totals()


def stream_movement_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute data quality metrics per warehouse and month from a stream of stock movements."""
    inputs = InputFolder(spark, input_dir)
    raw_dfs = inputs.raw_tables([MOVEMENTS, INVENTORY, PURCHASES])
    stream = QualityStream(spark, scratch(spark, "quality").uri)
    source = Inbox.backfill(MOVEMENTS, raw_dfs[MOVEMENTS])
    stream.start(
        source, inputs.aliases, raw_dfs[INVENTORY], raw_dfs[PURCHASES]
    ).awaitTermination()
    return stream.counts()
