from __future__ import annotations

from scrubline.profiling.cells import UnpivotedCells
from scrubline.profiling.duplicates import find_conflicting_ids
from scrubline.sources.tables import PRODUCTS
from tests.support import create_raw_df, collect_tuples


def test_unpivots_only_conflicting_ids(spark, shuffles, monkeypatch):
    unpivot_inputs = []
    original_unpivot = UnpivotedCells.unpivot
    monkeypatch.setattr(
        UnpivotedCells,
        "unpivot",
        lambda self, dfs, **kwargs: unpivot_inputs.append(dfs)
        or original_unpivot(self, dfs, **kwargs),
    )
    unique_rows = [{"product_id": f"P{n}"} for n in range(200)]
    conflicting_rows = [
        {"product_id": key, "status": status}
        for key in ("D", None)
        for status in ("on", None, "on")
    ]
    conflicts_df = find_conflicting_ids(
        {
            PRODUCTS: create_raw_df(
                spark, PRODUCTS, *unique_rows, *unique_rows[:5], *conflicting_rows
            )
        }
    )
    assert collect_tuples(conflicts_df) == [
        (PRODUCTS.name, "D", "status", 2, "on", "on")
    ]
    assert unpivot_inputs[-1][PRODUCTS].count() == 2 and shuffles.carrying(
        "_short_hash"
    )
