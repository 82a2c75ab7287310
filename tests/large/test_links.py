from __future__ import annotations

import pytest

from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules import links
from scrubline.sources.tables import (
    INVENTORY,
    MOVEMENT_ITEM_FK,
    MOVEMENTS,
    ROW_NUMBER_COL,
)
from tests.support import create_raw_df, collect_tuples


@pytest.mark.parametrize("few_missing", [False, True])
def test_foreign_key_check_does_not_shuffle_full_rows(
    spark, shuffles, monkeypatch, few_missing
):
    monkeypatch.setattr(
        links, "fits_broadcast", lambda df: few_missing and df.columns == ["item_id"]
    )
    raw_df = create_raw_df(
        spark,
        MOVEMENTS,
        *(
            {"item_id": item_id}
            for item_id in ["A", None, "gone", "B", "gone", "a", ""]
        ),
    )
    items_df = create_raw_df(
        spark, INVENTORY, *({"item_id": item_id} for item_id in ["A", "A", "B", None])
    )
    plan = CleaningPlan.of(MOVEMENTS, raw_df, raw_df).apply(
        links.check_link, MOVEMENT_ITEM_FK, items_df
    )
    assert collect_tuples(plan.flags(), ROW_NUMBER_COL, "value") == [
        (3, None),
        (4, "gone"),
        (6, "gone"),
        (7, "a"),
        (8, ""),
    ]
    assert (
        shuffles.of(plan.rows).count() == 7
        and shuffles.carrying("item_id")
        and not shuffles.carrying("notes")
    )
