"""Predict purchase order cancellation risk and lead time from historical purchases."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from scrubline.functions.text import lookup_key
from scrubline.models.effects import AdditiveModel
from scrubline.models.quality import ScoringResult, area_under_roc
from scrubline.operators.joins import even_join
from scrubline.reports.inventory import get_item_categories
from scrubline.reports.procurement import (
    VALID_LEAD_DAYS_RANGE,
    LONG_LEAD_DAYS,
    VALID_LEAD_TIME_CONDITION,
    with_lead_time,
)
from scrubline.sources.storage import stage
from scrubline.sources.tables import ROW_NUMBER_COL

# Row count at which a level's effect gets half weight. Binary labels are less informative, so they need more rows.
CANCEL_FACTORS = {"category": 20, "note": 30, "supplier": 15}
LEAD_FACTORS = {"category": 2, "note": 5, "supplier": 2}


def build_features(
    purchases: DataFrame, inventory: DataFrame, raw_purchases: DataFrame | None = None
) -> DataFrame:
    """Build and stage model features from cleaned purchases. Factors are hashed, so null becomes its own level."""
    enriched = even_join(
        with_lead_time(purchases),
        get_item_categories(inventory),
        ["item_id"],
        census=raw_purchases,
    )
    factors = {
        "category": "category",
        "note": lookup_key("notes"),
        "supplier": "supplier_id",
    }
    hashed = enriched.withColumns(
        {name: xxhash64(column) for name, column in factors.items()}
    )
    return stage(
        hashed.selectExpr(
            ROW_NUMBER_COL, "po_id", "order_date", "status", "lead_time_days", *factors
        ),
        "factors",
    )


def cancel_risk(orders: DataFrame, cutoff: datetime.date) -> ScoringResult:
    """Train on :func:`build_features` orders before ``cutoff`` and predict cancellation probability from then on."""
    train_df = orders.filter(f"order_date < DATE'{cutoff}' AND status IS NOT NULL")
    model = AdditiveModel.fit(
        train_df, "int(status = 'cancelled')", CANCEL_FACTORS, default=0.5
    )
    predictions = model.predict(
        orders.filter(f"order_date >= DATE'{cutoff}'"),
        "cancel_probability",
        0.001,
        0.999,
    )
    label_sql = "status = 'cancelled' AS was_cancelled"
    scored_df = stage(
        predictions.selectExpr(
            ROW_NUMBER_COL, "po_id", "cancel_probability", label_sql
        ),
        "scores",
    )
    labelled_df = scored_df.filter("was_cancelled IS NOT NULL")
    auc = area_under_roc(labelled_df, "cancel_probability", "was_cancelled")
    return ScoringResult(
        scored_df, {"labelled_rows": labelled_df.count(), "area_under_roc": auc}
    )


def lead_time(orders: DataFrame, cutoff: datetime.date) -> ScoringResult:
    """Estimate the lead time of every order from :func:`build_features` outside the training set.

    The training set consists of orders before ``cutoff`` with a valid lead time.
    """
    train_condition = f"order_date < DATE'{cutoff}' AND {VALID_LEAD_TIME_CONDITION}"
    train_df = orders.filter(train_condition)
    model = AdditiveModel.fit(
        train_df, "lead_time_days", LEAD_FACTORS, default=LONG_LEAD_DAYS
    )
    predictions = model.predict(
        orders.filter(f"({train_condition}) IS NOT TRUE"),
        "estimated_days",
        *VALID_LEAD_DAYS_RANGE,
    )
    scored_df = stage(
        predictions.selectExpr(
            ROW_NUMBER_COL, "po_id", "lead_time_days", "estimated_days"
        ),
        "scores",
    )
    # An exact median is cheap here: it keeps a count per distinct value, and only a few dozen values are valid.
    labelled_df = scored_df.filter(VALID_LEAD_TIME_CONDITION).withColumn(
        "median", train_df.selectExpr("median(lead_time_days)").scalar()
    )
    metrics = labelled_df.selectExpr(
        "count(*) AS labelled_rows",
        "avg(abs(estimated_days - lead_time_days)) AS mean_absolute_error",
        "avg(abs(median - lead_time_days)) AS error_of_always_the_median",
    )
    return ScoringResult(scored_df, metrics.first().asDict())
