from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from scrubline.llm import mixing
from scrubline.llm.queries import source_mix, compute_default_repetition_rates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_input_folder,
    create_df,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

COLUMNS = ("doc_id", "text", "source")


def reference_mixing_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_sources = [
            source for source in source_sizes if source not in capped_targets
        ]
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped_sources)
            for source in uncapped_sources
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_sources
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_redistributes_excess_budget_and_meets_source_targets(spark, tmp_path):
    rng = random.Random(1)
    doc_counts = {
        "hot": 3000,
        "Z": 300,
        "a": 900,
        "": 200,
        "é": 1500,
        "😀": 400,
        "\uffee": 2000,
        None: 700,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1 - i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (-99, None, "silent")
    ]
    result_rows = source_mix(
        spark, write_input_folder(tmp_path, documents=table(rows, COLUMNS))
    ).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(source_sizes)
    assert {row.doc_id: row.size for row in result_rows} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    for row in result_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        rate = row.target / max(row.source_size, 1)
        assert (
            row.taken == row.size * row.copies
            and math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_mix_matches_copy_counts_regardless_of_partitioning(spark, as_if_large):
    rows = [
        (doc_id, f"text {doc_id}", "hot" if doc_id % 9 else None)
        for doc_id in range(9000)
    ]
    rows += [
        (None, "no id", "b"),
        (1, "text 1", "hot"),
        (-1, "long " * 20_000, "b"),
        (-2, "no weight", "c"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, COLUMNS), "plan", "key", "row", "size", "rate", "_salt"
    )
    sizes_df = mixing.measure(docs_df)
    weight_rows = [("hot", 1), (None, 1), ("b", 1), ("b", 1), ("absent", 5)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight int")
    rates_df = mixing.compute_sampling_rates(
        sizes_df, weights_df, budget=1.0, max_repeats=3
    )
    assert collect_tuples(rates_df, "source", "target") == [
        (None, 6000.0),
        ("b", pytest.approx(32_006 * 2 / 3)),
        ("c", 0.0),
        ("hot", pytest.approx(32_006 / 3)),
    ]
    mixed_df = mixing.mix(docs_df.repartition(5, "text"), rates_df)
    assert mixed_df.columns == docs_df.columns
    copy_counts = collect_tuples(
        mixing.count_copies(sizes_df, rates_df), "doc_id", "copies"
    )
    assert collect_tuples(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in copy_counts for _ in range(copies)
    ]


def test_empty_corpus_produces_empty_mix(spark):
    docs_df = create_df(spark, [], COLUMNS)
    assert (
        mixing.mix(
            docs_df, compute_default_repetition_rates(mixing.measure(docs_df))
        ).count()
        == 0
    )


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    rows = [
        (doc_id, "five words in each text", f"source {doc_id:04}")
        for doc_id in range(3000)
    ]
    sizes_df = mixing.measure(create_df(spark, rows, COLUMNS))
    mean_copies_df = (
        mixing.count_copies(sizes_df, compute_default_repetition_rates(sizes_df))
        .groupBy("rate")
        .avg("copies")
    )
    assert [rate for rate, _ in collect_tuples(mean_copies_df)] == pytest.approx(
        [5 / 6, 5 / 3, 2]
    )
    for rate, mean in collect_tuples(mean_copies_df):
        assert abs(mean - rate) <= 3 * math.sqrt(rate % 1 * (1 - rate % 1) / 1000)
