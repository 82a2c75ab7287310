"""Run the models on a folder of raw tables. Each trains on data before a cutoff date and logs holdout metrics."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from scrubline.models.movements import predict_movement_types
from scrubline.models.purchases import cancel_risk, lead_time, build_features
from scrubline.models.quality import ScoringResult
from scrubline.plans.catalog import clean_tables, plan
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.tables import INVENTORY, MOVEMENTS, PURCHASES

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime.date(2024, 7, 1)


def po_cancel_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict cancellation probability for purchases on or after ``cutoff`` from item category, note and supplier."""
    inputs = InputFolder(spark, source)
    return _report_scores(
        inputs,
        target,
        "po_cancel_risk",
        cancel_risk(_load_purchase_features(inputs), cutoff),
    )


def lead_time_estimate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate lead times for purchases on or after ``cutoff`` and those with a missing or invalid expected date."""
    inputs = InputFolder(spark, source)
    return _report_scores(
        inputs,
        target,
        "lead_time_estimate",
        lead_time(_load_purchase_features(inputs), cutoff),
    )


def movement_type_suggest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Suggest a type, for manual review, for movements of unknown type and all those on or after ``cutoff``."""
    inputs = InputFolder(spark, source)
    return _report_scores(
        inputs,
        target,
        "movement_type_suggest",
        predict_movement_types(plan(inputs, MOVEMENTS), cutoff),
    )


def _load_purchase_features(inputs: InputFolder) -> DataFrame:
    return build_features(
        *clean_tables(inputs, PURCHASES, INVENTORY), inputs.raw(PURCHASES)
    )


def _report_scores(
    inputs: InputFolder, target: str | None, model_name: str, result: ScoringResult
) -> DataFrame:
    logger.info("%s on rows it did not learn from: %s", model_name, result.quality)
    OutputFolder.beside(inputs, target).write_report(model_name, result.quality)
    return result.rows
