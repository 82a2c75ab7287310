"""Check approximate profiling statistics against exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest

from scrubline.profiling import columns, estimates
from scrubline.sources.tables import MOVEMENTS
from tests.support import create_raw_df, collect_tuples


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    item_ids = (
        ["hot"] * 6000
        + [""] * 200
        + ["rare"] * 99
        + [None] * 1000
        + [f"I{n}" for n in range(13_701)]
    )
    rng.shuffle(item_ids)
    return [
        {
            "movement_id": f"M{n}",
            "item_id": item_id,
            "warehouse": "" if n % 2 else " ",
            "quantity": quantity,
        }
        for n, item_id in enumerate(item_ids)
        for quantity in [rng.choice(["junk", "7", str(rng.lognormvariate(0, 3))])]
    ]


@pytest.fixture(scope="module")
def tables(spark, records):
    return {MOVEMENTS: create_raw_df(spark, MOVEMENTS, *records).repartition(5)}


def test_distinct_count_estimates_are_within_tolerance(tables, records):
    for _, column, non_null_count, estimate in collect_tuples(
        estimates.estimate_distinct_counts(tables)
    ):
        values = [
            record[column] for record in records if record.get(column) is not None
        ]
        assert non_null_count == len(values) and estimate == pytest.approx(
            len(set(values)), rel=0.05
        )


def test_quartile_estimates_are_within_rank_tolerance(tables, records):
    quantities = sorted(
        float(record["quantity"]) for record in records if record["quantity"] != "junk"
    )
    ((_, _, count, *quartiles),) = collect_tuples(
        estimates.estimate_quartiles(tables, {MOVEMENTS: ["quantity"]})
    )
    assert count == len(quantities)
    for probability, value in zip([0.25, 0.5, 0.75], quartiles):
        tolerance = 0.001 * count + 1
        assert value in quantities
        assert (
            bisect_left(quantities, value) + 1 - tolerance
            <= probability * count
            <= bisect_right(quantities, value) + tolerance
        )


def test_heavy_hitters_include_key_at_exactly_one_percent(tables):
    heavy_hitters_df = estimates.find_heavy_hitters(
        tables, {MOVEMENTS: ["item_id", "movement_id", "notes"]}
    )
    assert collect_tuples(heavy_hitters_df.drop("table_name")) == [
        ("item_id", "", 20_000, 200),
        ("item_id", "hot", 20_000, 6000),
    ]
