from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scrubline.llm import hamming_index, near_dedup
from scrubline.llm.distinct_sets import with_component
from scrubline.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from scrubline.llm.signatures import SignatureLayout
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples


def reference_similar_pairs(texts, shingle, threshold_pct):
    """Return shingle set sizes and the Jaccard similarity of each pair meeting the threshold, by brute force."""

    def build_shingles(words):
        return {
            tuple(words[start : start + shingle])
            for start in range(max(len(words) - shingle + 1, 1))
        } - {()}

    shingle_ids = {}
    shingle_sets = [build_shingles(split_words(lower_ascii(text))) for text in texts]
    bitsets = [
        sum(1 << shingle_ids.setdefault(ngram, len(shingle_ids)) for ngram in ngrams)
        for ngrams in shingle_sets
    ]
    similarities = {}
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = (bitsets[left] & bitsets[right]).bit_count()
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            similarities[left, right] = intersection_size / union_size
    return list(map(len, shingle_sets)), similarities


def reference_near_dedup(texts, shingle, threshold_pct):
    sizes, similar_pairs = reference_similar_pairs(texts, shingle, threshold_pct)
    component_ids = list(range(len(texts)))
    for left, right in similar_pairs:
        if component_ids[left] != component_ids[right]:
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(zip(range(len(texts)), sizes, component_ids))


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_varied_corpus():
    """Build a corpus of star clusters, edit chains and templated texts, with many pairs on each side of the thresholds."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two",
        "x",
        "a b c",
        "a b c a b c",
        "a b c a b c a b c",
    ]
    texts += [
        edited(generate_prose(1, 150), rng.randint(0, 7), rng) for _ in range(150)
    ]
    for seed in range(2, 8):
        texts.append(generate_prose(seed, 40 * seed))
        for _ in range(15):
            texts.append(edited(texts[-1], rng.randint(1, seed + 1), rng))
    texts += [
        f"{generate_prose(9, 120)} {generate_prose(100 + seed, 4 + seed % 40)}"
        for seed in range(120)
    ]
    return rng.sample(texts, len(texts))


def test_duplicate_groups_match_reference(spark):
    texts = make_varied_corpus()
    groups_df = find_near_duplicate_groups(create_df(spark, enumerate(texts)))
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(texts, 5, 80)


def test_tiling_skewed_buckets_finds_all_similar_pairs(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(hamming_index, "TILE", 16)
    monkeypatch.setattr(near_dedup, "CROWDED", 5)
    monkeypatch.setattr(near_dedup, "WORTH_SAMPLING", 32)
    monkeypatch.setattr(
        near_dedup,
        "star_pairs",
        lambda df: hamming_index.star_pairs(df).filter("left % 4 = 0"),
    )
    texts = make_varied_corpus()
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), shingle=3, similarity=0.85
    )
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(texts, 3, 85)


def test_large_groups_and_shared_templates_avoid_pair_explosion(spark, monkeypatch):
    rng, comparison_counts = random.Random(1), []

    def spy_crossing_pairs(members, layout, close):
        comparison_counts.append(members.agg(F.sum("outsiders")).first()[0] or 0)
        return hamming_index.crossing_pairs(members, layout, close)

    monkeypatch.setattr(near_dedup, "crossing_pairs", spy_crossing_pairs)
    monkeypatch.setattr(near_dedup, "CROWDED", 10)
    near_duplicates = [edited(generate_prose(1, 200), 1, rng) for _ in range(1500)]
    templated_texts = [
        f"{generate_prose(2, 100)} {generate_prose(10 + seed, 30)}"
        for seed in range(1500)
    ]
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(near_duplicates + templated_texts))
    )
    assert collect_tuples(groups_df, "component_id") == [(0,)] * 1500 + [
        (doc_id,) for doc_id in range(1500, 3000)
    ]
    assert comparison_counts[0] < 0.01 * math.comb(1500, 2)


def make_chained_duplicates(count, rng):
    texts = [generate_prose(1, 150)]
    while len(texts) < count:
        texts.append(edited(rng.choice(texts), 1, rng))
    return texts


@pytest.fixture
def work(monkeypatch):
    """Count rows joined to their component, bucket members across all keys, and candidate comparisons."""
    metrics = {"joined": 0}

    def spy_with_component(df, components):
        metrics["joined"] += df.count()
        return with_component(df, components)

    def spy_contested_members(*args):
        members = hamming_index.contested_members(*args)
        metrics["members"] = members.count()
        return members

    def spy_crossing_pairs(members, layout, close):
        metrics["meetings"] = members.agg(F.sum("outsiders")).first()[0] or 0
        return hamming_index.crossing_pairs(members, layout, close)

    monkeypatch.setattr(hamming_index, "with_component", spy_with_component)
    monkeypatch.setattr(near_dedup, "contested_members", spy_contested_members)
    monkeypatch.setattr(near_dedup, "crossing_pairs", spy_crossing_pairs)
    return metrics


def test_large_sparse_group_is_not_replicated_per_bucket_key(spark, work):
    rng = random.Random(1)
    texts = make_chained_duplicates(2000, rng) + [
        edited(generate_prose(1, 150), 9, rng) for _ in range(20)
    ]
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), shingle=3, similarity=0.85
    )
    assert collect_tuples(groups_df, "component_id") == [(0,)] * 2000 + [
        (doc_id,) for doc_id in range(2000, 2020)
    ]
    assert work["joined"] == len(texts) and work["members"] < 2 * len(texts)


def test_comparisons_are_bounded_for_near_misses_of_large_group(spark, work):
    rng = random.Random(1)
    texts = [edited(generate_prose(1, 200), 1 + 5 * (i % 2), rng) for i in range(1200)]
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), shingle=3, similarity=0.85
    )
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(texts, 3, 85)
    assert work["meetings"] < 100 * len(texts)


def test_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    long_text = generate_prose(1, 400_000)
    tied_text = "a b c d e f g h"
    rows = [
        (4, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (None, "only nulls"),
        (None, "ONLY nulls"),
        (9, tied_text),
    ]
    rows += [
        (9, tied_text),
        (9, tied_text.upper()),
        (10, f"{tied_text} i"),
        (9, "another text"),
        (11, None),
        (12, None),
        (13, " "),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "text_hash", "listed_doc_id", "key", "leads", "node"
    )
    deduped_df = drop_near_duplicates(docs_df, find_near_duplicate_groups(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (9,),
        (9,),
        (11,),
        (12,),
        (13,),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        SignatureLayout.for_similarity(0.85),
        SignatureLayout(5, 7, 2),
        SignatureLayout(9, 3, 0),
    ],
)
def test_signatures_within_radius_always_share_a_key(spark, layout):
    rng = np.random.default_rng(1)
    symbols = rng.integers(1 << layout.bits, size=(300, layout.length, layout.chunks))
    # Worst case: mismatches are spread as evenly as possible across the chunks.
    mismatch_mask = np.arange(layout.length * layout.chunks) < layout.radius
    mismatch_mask = rng.permuted(
        np.tile(mismatch_mask.reshape(symbols.shape[1:]), (300, 1, 1)), axis=1
    )
    mutated = symbols ^ mismatch_mask * rng.integers(
        1, 1 << layout.bits, size=symbols.shape
    )
    left, right = (
        (values << layout.bits * np.arange(layout.length)[:, None]).sum(axis=1)
        for values in (symbols, mutated)
    )
    assert (layout.keys(left) == layout.keys(right)).any(axis=1).all()
    pairs_df = spark.createDataFrame(
        zip(left.tolist(), right.tolist()), "one array<bigint>, other array<bigint>"
    )
    assert collect_tuples(
        pairs_df.select(layout.distance(col("one"), col("other"))).distinct()
    ) == [(layout.radius,)]


def test_signature_distances_follow_binomial_distribution(spark):
    layout = SignatureLayout.for_similarity(0.85)
    rows = [
        (
            0,
            *(
                " ".join(f"{pair}-{word}" for word in range(size))
                for size in (170, 200)
            ),
        )
        for pair in range(2000)
    ]
    pairs_df = create_df(spark, rows, ("id", "one", "other"))
    sketches_df = pairs_df.select(
        *(layout.sketch(col(side), 1).alias(side) for side in ("one", "other"))
    )
    distances = np.array(
        sketches_df.select(
            layout.distance(col("one.signature"), col("other.signature"))
        ).collect()
    )
    assert distances.mean() == pytest.approx(126 * 0.15, rel=0.02)
    assert distances.var() == pytest.approx(126 * 0.15 * 0.85, rel=0.1)
    assert distances.max() < layout.radius
