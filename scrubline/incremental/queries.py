"""Backfills that merge a stored raw table as multiple deliveries and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.incremental.balances import Books, DailyBalances
from scrubline.incremental.purchases import LatestPurchases
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.tables import MOVEMENTS, PURCHASES
