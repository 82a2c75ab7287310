from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from scrubline.llm import jaccard_join, pivots
from scrubline.llm.arrays import unflatten_strings
from scrubline.llm.jaccard_join import find_similar_groups, find_similar_pairs
from scrubline.llm.signatures import compute_shingle_sets
from tests.llm.support import create_df, generate_prose, with_conflicting_columns
from tests.llm.test_near_dedup import (
    reference_similar_pairs,
    reference_near_dedup,
    make_chained_duplicates,
    edited,
    make_varied_corpus,
)
from tests.support import collect_tuples


def make_sliding_window_texts(count, window_size=60):
    """Generate overlapping excerpts whose similarity edges form a chain across every pivot cell boundary."""
    words = generate_prose(77, count + window_size).split()
    return [" ".join(words[start : start + window_size]) for start in range(count)]


def make_threshold_cases():
    """Generate texts with shingle sets of many sizes at the similarity threshold.

    Each set comes with its largest superset that meets the threshold and the smallest that does not.
    """
    sizes = [
        (size, extra)
        for size in range(1, 130)
        for extra in (0, size // 9, size // 9 + 1)
    ]
    return [
        " ".join(f"{size}-{i}" for i in range(size + extra + 2))
        for size, extra in sizes
    ]


def build_region_table(texts):
    shingles, sizes = compute_shingle_sets(pa.array(texts), 3)
    nodes = np.arange(len(texts))
    return pa.table(
        {
            "node": nodes,
            "component": nodes,
            "shingles": unflatten_strings(shingles, 8 * np.r_[0, sizes.cumsum()]),
        }
    )


@pytest.fixture
def distances(monkeypatch):
    """Record the number of distance computations for each pivot in a task."""
    counts = []
    original_measure = pivots._Region._measure
    monkeypatch.setattr(
        pivots._Region,
        "_measure",
        lambda *args: counts.append(len(args[2])) or original_measure(*args),
    )
    return counts


def test_groups_match_all_pairs_reference(spark):
    texts = (
        make_varied_corpus()
        + make_threshold_cases()
        + make_chained_duplicates(300, random.Random(2))
    )
    groups_df = find_similar_groups(
        create_df(spark, enumerate(texts)), shingle=3, similarity=0.9
    )
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(texts, 3, 90)


def test_pairs_cover_similar_distinct_sets_and_map_duplicates_to_first_occurrence(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 40 * jaccard_join.MIN_WEIGHT)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 6)
    texts = make_varied_corpus()
    _, edges = reference_similar_pairs(texts, 5, 80)
    canonical_ids = {
        later: earlier
        for (earlier, later), similarity in reversed(edges.items())
        if similarity == 1
    }
    expected = [(later, earlier, 1.0) for later, earlier in canonical_ids.items()]
    expected += [
        (*pair[::-1], similarity)
        for pair, similarity in edges.items()
        if not canonical_ids.keys() & pair
    ]
    assert collect_tuples(
        find_similar_pairs(create_df(spark, enumerate(texts)))
    ) == sorted(expected)


def test_pivots_recursively_partition_single_region(spark, monkeypatch):
    partition_calls = []
    original_next_regions = jaccard_join._next_regions
    monkeypatch.setattr(
        jaccard_join,
        "families",
        lambda nodes_df, _: nodes_df.selectExpr("node", "0L AS family"),
    )
    monkeypatch.setattr(
        jaccard_join,
        "_next_regions",
        lambda *args: partition_calls.append(args) or original_next_regions(*args),
    )
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 200 * jaccard_join.MIN_WEIGHT)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 20)
    texts = [
        text for i, text in enumerate(make_sliding_window_texts(1500)) if i % 50 > 2
    ]
    groups_df = find_similar_groups(
        create_df(spark, enumerate(texts)), shingle=3, similarity=0.9
    )
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(texts, 3, 90)
    assert len(partition_calls) > 1


def test_large_groups_near_neighbours_and_shared_templates_avoid_tiling(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    tile_row_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(members_df):
        tiles_df = original_tiles(members_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 100 * jaccard_join.MIN_WEIGHT)
    texts = [edited(generate_prose(1, 150), 1 + 4 * (i % 2), rng) for i in range(800)]
    texts += [
        f"{generate_prose(2, 100)} {generate_prose(10 + seed, 12)}"
        for seed in range(700)
    ]
    groups_df = find_similar_groups(
        create_df(spark, enumerate(texts)), shingle=3, similarity=0.9
    )
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(texts, 3, 90)
    assert sum(tile_row_counts) < len(texts)


def test_pivot_pruning_finds_all_edges_and_skips_most_distance_computations(distances):
    texts = make_sliding_window_texts(1500)
    edges = pivots.find_region_links(
        build_region_table(texts), Fraction(9, 10), every_link=True
    ).to_pylist()
    assert {
        (row["left"], row["right"]): row["similarity"] for row in edges
    } == reference_similar_pairs(texts, 3, 90)[1]
    assert sum(distances) < 0.2 * len(texts) ** 2 / 2


def test_initial_pivots_connect_near_duplicates(distances):
    rng = random.Random(1)
    region = build_region_table(
        [edited(generate_prose(1, 200), 1, rng) for _ in range(1000)]
    )
    assert (
        len(pivots.find_region_links(region, Fraction(9, 10), every_link=False)) == 999
    )
    assert len(distances) == pivots.LOCAL_PIVOTS


def test_handles_long_texts_ties_duplicates_null_ids_and_conflicting_columns(spark):
    long_text = generate_prose(1, 300_000)
    tied_text = "a b c d e f g h"
    rows = [
        (4, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (None, "only nulls"),
        (9, tied_text),
        (9, tied_text),
        (8, tied_text.upper()),
    ]
    rows += [(10, f"{tied_text} i"), (9, "another text"), (11, None), (12, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "text_hash", "size", "region", "node", "first"
    )
    assert collect_tuples(find_similar_groups(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 3), (3, 3), (4, 3)],
        *[(8, 8), (9, 8), (9, 8), (9, 9), (10, 8), (11, 11), (12, 12)],
    ]


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        find_similar_pairs(create_df(spark, []), similarity=0)
