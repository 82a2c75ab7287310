"""Test the left join that lets unmatched rows bypass the shuffle against a dictionary lookup."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from scrubline.llm import bypass
from tests.support import assert_same_rows, collect_tuples

IDS = [None, None, 0, -(2**63), 2**63 - 1, *range(4000)]
LOOKUP_VALUES = {
    key: f"partner of {key}" for key in [None, -(2**63), 5000, *range(0, 4000, 10)]
}


def run_join_and_count_input_rows(spark, monkeypatch) -> tuple[list[tuple], int]:
    """Return the joined rows and the row count of the final join's left input.

    The non-key columns deliberately collide with the filter's internal column names.
    """
    input_df = spark.createDataFrame(
        [(key, 1, 2) for key in IDS], "id bigint, filter_place int, filter_word int"
    )
    lookup_df = spark.createDataFrame(
        list(LOOKUP_VALUES.items()), "id bigint, note string"
    )
    original_join = type(input_df).join
    left_inputs = []
    monkeypatch.setattr(
        type(input_df),
        "join",
        lambda left_df, *args: left_inputs.append(left_df)
        or original_join(left_df, *args),
    )
    joined_df = bypass.left_join_as_struct(
        input_df, {"id": col("id")}, lookup_df, "partner"
    )
    return (
        collect_tuples(joined_df, *input_df.columns, "partner.note"),
        left_inputs[-1].count(),
    )


@pytest.mark.parametrize(
    ("words", "fewest", "most"),
    [(1000, 404, 640), (15, 640, 2400), (1, len(IDS), len(IDS))],
)
def test_filter_size_affects_shuffled_row_count_but_not_result(
    spark, as_if_large, monkeypatch, words, fewest, most
):
    monkeypatch.setattr(bypass, "MAX_BROADCAST_KEYS", words)
    joined_rows, shuffled_row_count = run_join_and_count_input_rows(spark, monkeypatch)
    assert_same_rows(joined_rows, [(key, 1, 2, LOOKUP_VALUES.get(key)) for key in IDS])
    assert fewest <= shuffled_row_count <= most
