from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubline.llm.line_dedup import (
    apply_bitmaps,
    encode_bitmap,
    compute_keep_bitmaps,
    decode_kept_ranges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    lower_ascii,
    generate_random_strings,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_line_dedup(rows):
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_by_line = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize_line(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or first_doc_by_line[normalize_line(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def run_line_dedup(docs_df):
    return collect_tuples(
        apply_bitmaps(docs_df, compute_keep_bitmaps(docs_df)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "kept_text",
    )


def test_line_spanning_range_partitions_is_kept_only_in_first_document(
    spark, as_if_large
):
    fragments = ["a line in most texts\n"] * 6 + [
        " A LINE in most texts\r\n",
        "\n",
        "ééééé",
        "ÉÉÉÉ",
        "nine 😀 ch\n",
        "\t",
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *generate_random_strings(1, fragments, 400, 12)],
            start=-20,
        )
    )[::-1]
    assert_same_rows(
        run_line_dedup(create_df(spark, rows)), list(reference_line_dedup(rows))
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_handles_duplicate_and_null_ids_long_texts_and_conflicting_columns(
    request, spark, session
):
    request.getfixturevalue(session)
    first_line = "the first shared line"
    second_line = "the second shared line"
    long_text = "\n".join(f"line number {i % 40_000}" for i in range(100_000))
    rows = [
        (None, first_line),
        (None, second_line),
        (None, f"{second_line}\nx"),
        (5, f"{first_line}\n{first_line}"),
        (5, first_line),
        (6, first_line),
        (6, first_line),
    ]
    rows += [(7, long_text[:200_000]), (8, long_text), (2**63 - 1, first_line)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "edit", "text_hash", "n_lines", "keep_bitmap"
    )
    assert_same_rows(run_line_dedup(docs_df), list(reference_line_dedup(rows)))
    assert run_line_dedup(create_df(spark, [])) == []


@settings(database=None)
@given(st.sets(st.integers(0, 999)))
def test_bitmap_encoding_round_trips(dropped_lines):
    kept_lines = [
        line
        for kept_range in decode_kept_ranges(encode_bitmap(sorted(dropped_lines)))
        for line in range(1000)[kept_range]
    ]
    assert kept_lines == sorted(set(range(1000)) - dropped_lines)


def test_bitmaps_are_compressed():
    assert encode_bitmap([]) == b""
    assert len(encode_bitmap(list(range(500_000, 900_000)))) == 6
