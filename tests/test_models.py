"""Evaluate the models on holdout data and check for label leakage and sensitivity to partitioning."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scrubline.models.movements import predict_movement_types
from scrubline.models.purchases import cancel_risk, lead_time, build_features
from scrubline.models.queries import (
    TRAINING_CUTOFF,
    lead_time_estimate,
    movement_type_suggest,
    po_cancel_risk,
)
from scrubline.plans.catalog import clean_tables
from scrubline.plans.supply_chain import clean_movements
from scrubline.sources.dictionaries import DEFAULT_ALIASES, build_alias_table
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import INVENTORY, MOVEMENTS, PURCHASES, ROW_NUMBER_COL
from tests.support import create_raw_df, collect_tuples


def run(query, spark, data_dir, tmp_path):
    predictions = query(spark, str(data_dir / "sf0.01"), str(tmp_path)).toPandas()
    return predictions, json.loads(
        (tmp_path / "_reports" / f"{query.__name__}.json").read_text()
    )


def test_cancel_risk_ranks_cancelled_orders_higher(spark, data_dir, tmp_path):
    predictions, report = run(po_cancel_risk, spark, data_dir, tmp_path)
    positive_scores, negative_scores = (
        predictions.cancel_probability[predictions.was_cancelled.eq(label)].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores) + 1).mean() / 2
    assert predictions.cancel_probability.between(0, 1).all()
    assert report["area_under_roc"] == pytest.approx(auc) and auc >= 0.65


def test_lead_time_model_beats_median_baseline(spark, data_dir, tmp_path):
    predictions, report = run(lead_time_estimate, spark, data_dir, tmp_path)
    mae = (
        (predictions.estimated_days - predictions.lead_time_days)[
            predictions.lead_time_days.between(1, 59)
        ]
        .abs()
        .mean()
    )
    assert (
        predictions.estimated_days.between(1, 59).all()
        and predictions.lead_time_days.isna().any()
    )
    assert (
        report["mean_absolute_error"] == pytest.approx(mae)
        and mae <= 0.7 * report["error_of_always_the_median"]
    )


def test_movement_type_model_beats_majority_class_baseline(spark, data_dir, tmp_path):
    predictions, report = run(movement_type_suggest, spark, data_dir, tmp_path)
    labeled = predictions.dropna(subset="known_type")
    accuracy = labeled.known_type.eq(labeled.suggested_type).mean()
    assert predictions.confidence.between(0.25, 1).all() and len(labeled) < len(
        predictions
    )
    assert report["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= labeled.known_type.value_counts(normalize=True).max() + 0.15


@pytest.mark.parametrize(
    "model, score", [(cancel_risk, "cancel_probability"), (lead_time, "estimated_days")]
)
def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, data_dir, model, score
):
    orders_df = build_features(
        *clean_tables(
            InputFolder(spark, str(data_dir / "sf0.001")), PURCHASES, INVENTORY
        )
    )
    is_holdout = col("order_date") >= TRAINING_CUTOFF
    masked_df = orders_df.withColumns(
        {name: when(~is_holdout, col(name)) for name in ("status", "lead_time_days")}
    )
    masked_result = model(masked_df.repartition(5), TRAINING_CUTOFF)
    unmasked_result = model(orders_df, TRAINING_CUTOFF)
    assert collect_tuples(masked_result.rows, ROW_NUMBER_COL, score) == collect_tuples(
        unmasked_result.rows, ROW_NUMBER_COL, score
    )


def test_movement_type_predictions_ignore_labels_and_work_without_training_data(spark):
    raw_df = create_raw_df(
        spark,
        MOVEMENTS,
        *({"movement_type": label, "quantity": "-3"} for label in ("adj", "out", "?")),
    )
    scored = predict_movement_types(
        clean_movements(raw_df, build_alias_table(spark, DEFAULT_ALIASES)),
        TRAINING_CUTOFF,
    )
    assert (
        collect_tuples(scored.rows, "suggested_type", "confidence")
        == [("IN", 0.25)] * 3
    )
