"""Predict a type for stock movements whose recorded type is not recognised."""

from __future__ import annotations

import datetime

from pyspark.sql.functions import expr, xxhash64

from scrubline.functions.text import is_blank, lookup_key, quoted_list
from scrubline.labels import MOVEMENT_TYPES
from scrubline.models.bayes import NaiveBayes
from scrubline.models.quality import ScoringResult
from scrubline.operators.cleaning import CleaningPlan
from scrubline.sources.storage import stage
from scrubline.sources.tables import ROW_NUMBER_COL


def predict_movement_types(
    movements: CleaningPlan, cutoff: datetime.date
) -> ScoringResult:
    """Train on movements with a recognised type before ``cutoff`` and predict a type for all others.

    Features are the note, the presence of a purchase order reference, and the sign and magnitude of the raw
    quantity. The cleaned quantity would leak the label, since only adjustments keep their sign.
    """
    quantity_bucket = expr(
        "struct(sign(quantity_read), floor(2 * log2(1 + abs(quantity_read))))"
    )
    features = {
        "booking": xxhash64(is_blank("reference_po"), quantity_bucket),
        "note": xxhash64(lookup_key("notes")),
    }
    label_sql = f"IF(movement_type IN ({quoted_list(MOVEMENT_TYPES)}), movement_type, NULL) AS known_type"
    features_df = movements.rows.withColumns(features).selectExpr(
        ROW_NUMBER_COL, "movement_id", "movement_date", label_sql, *features
    )
    staged_df = stage(features_df, "features")

    train_condition = f"movement_date < DATE'{cutoff}' AND known_type IS NOT NULL"
    model = NaiveBayes.fit(
        staged_df.filter(train_condition), "known_type", MOVEMENT_TYPES, list(features)
    )
    predictions = model.predict(
        staged_df.filter(f"({train_condition}) IS NOT TRUE"), "suggested_type"
    )
    scored_df = stage(
        predictions.selectExpr(
            ROW_NUMBER_COL, "movement_id", "known_type", "suggested_type", "confidence"
        ),
        "scores",
    )
    metrics = scored_df.selectExpr(
        "count(known_type) AS labelled_rows",
        "avg(int(known_type = suggested_type)) AS accuracy",
        f"avg(int(known_type = '{max(model.priors, key=model.priors.get)}')) AS accuracy_of_always_the_commonest",
    )
    return ScoringResult(scored_df, metrics.first().asDict())
