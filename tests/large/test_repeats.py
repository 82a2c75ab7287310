from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from scrubline.operators import sieve
from scrubline.operators.cleaning import CleaningPlan
from scrubline.sources.tables import PRODUCTS, ROW_NUMBER_COL
from tests.support import create_raw_df, collect_tuples


@pytest.mark.parametrize(
    ("start", "dropped"),
    [(CleaningPlan.of, [302, 303]), (CleaningPlan.by_id, [302, 303, 304])],
)
def test_deduplication_does_not_shuffle_unique_rows(spark, shuffles, start, dropped):
    records = [{}, *({"product_id": f"P{n}"} for n in range(299))]
    plan = start(
        PRODUCTS,
        create_raw_df(
            spark,
            PRODUCTS,
            *records,
            *records[:2],
            {"product_id": "P5", "status": "new"},
        ),
    )
    assert collect_tuples(shuffles.of(plan.rows), ROW_NUMBER_COL) == [
        (row_number,) for row_number in range(2, 305) if row_number not in dropped
    ]
    assert collect_tuples(plan.audit_log(), ROW_NUMBER_COL) == [
        (row_number,) for row_number in dropped
    ]
    assert (
        shuffles.carrying("status") + shuffles.carrying("valueWithExtremumOrdering")
        == 1
    )
    assert plan.suspects.count() < 60


def test_null_and_duplicate_row_numbers_do_not_drop_or_duplicate_rows(spark, shuffles):
    records = [
        {ROW_NUMBER_COL: n // 2 or None, "product_id": f"P{n}"} for n in range(200)
    ]
    plan = CleaningPlan.of(
        PRODUCTS, create_raw_df(spark, PRODUCTS, *records, records[0], records[9])
    )
    assert collect_tuples(plan.rows, "product_id") == sorted(
        (record["product_id"],) for record in records
    )


@pytest.mark.parametrize("most_blocks", [0, 100])
def test_bitmap_membership_is_exact_with_and_without_broadcast(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_BLOCKS", most_blocks)
    members = [-(2**63), -513, -1, 0, 63, 64, 511, 512, 2**63 - 1]
    numbers_df = spark.createDataFrame(
        [(n,) for n in {None, *members, *range(-600, 600)}], "n bigint"
    )
    bitmap = sieve.Bitmap(numbers_df.filter(col("n").isin(members)), col("n"))
    assert collect_tuples(bitmap.inside(numbers_df, col("n"))) == [
        (n,) for n in members
    ]
    assert bitmap.outside(numbers_df, col("n")).count() == numbers_df.count() - len(
        members
    )
