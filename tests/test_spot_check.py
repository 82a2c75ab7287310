"""Tests for approximate similarity search recall by mutation type. All names are synthetic."""

from __future__ import annotations

import math
import random

import pytest

from scrubline.operators import similarity, spot_check
from scrubline.operators.spot_check import estimate_max_missed_pairs, most_similar_pairs
from scrubline.sources.storage import stage
from tests.support import collect_tuples
from tests.test_similarity import generate_random_words

PAIR_COUNT = 1500


def insert_random_chars(name: str, count: int, rng: random.Random) -> str:
    for char in rng.sample("abcdefghijklmnopqrstuvwxyz", count):
        index = rng.randint(1, len(name) - 1)
        name = name[:index] + char + name[index:]
    return name


def substitute_random_chars(name: str, count: int, rng: random.Random) -> str:
    substitutions = dict(
        zip(rng.sample(range(len(name)), count), rng.sample("chnpty", count))
    )
    return "".join(substitutions.get(index, char) for index, char in enumerate(name))


# Each mutation keeps a 31-character name just within the similarity threshold of 90.
COMMON_MUTATIONS = {
    "two wrong letters": lambda name, rng: substitute_random_chars(name, 2, rng),
    "the same word added": lambda name, rng: f"{name} chuyen",
    "any word added": lambda name, rng: f"{generate_random_words(rng, 6)} {name}",
    "a word removed": lambda name, rng: name[:8] + name[13:],
}
HARD_MUTATIONS = {
    "three wrong letters": lambda name, rng: substitute_random_chars(name, 3, rng),
    "scattered insertions": lambda name, rng: insert_random_chars(name, 7, rng),
    "the same ending run on": lambda name, rng: f"{name}chuyent",
}


def search(spark, mutations, weight=lambda index: 1, method=most_similar_pairs):
    """Generate (name, variant) pairs by cycling through the mutations and return whether each pair is found."""
    rng, names = random.Random(1), []
    for index in range(PAIR_COUNT):
        name = generate_random_words(rng, 8, 4, 8, 8)
        names += [name, mutations[index % len(mutations)](name, rng)]
    rows = [(index, name, weight(index)) for index, name in enumerate(names)]
    names_df = stage(
        spark.createDataFrame(rows, "id bigint, text string, weight bigint"), "names"
    )
    actual_pairs = [
        tuple(sorted(pair))
        for pair in collect_tuples(method(names_df), "id", "other_id")
    ]
    expected_pairs = [(2 * index, 2 * index + 1) for index in range(PAIR_COUNT)]
    assert len(actual_pairs) == len(set(actual_pairs)) and set(actual_pairs) <= set(
        expected_pairs
    )
    return list(map(set(actual_pairs).__contains__, expected_pairs))


@pytest.fixture(autouse=True)
def as_if_very_long(monkeypatch):
    monkeypatch.setattr(spot_check, "CHECKED_TEXTS", 2 * PAIR_COUNT // 5)


@pytest.fixture
def signed_rows(monkeypatch):
    """Record the number of signature rows staged by each masking pass."""
    row_counts = []
    original_signed = similarity._signed

    def sign_and_count(*args):
        signatures_df = stage(original_signed(*args), "buckets")
        row_counts.append(signatures_df.count())
        return signatures_df

    monkeypatch.setattr(similarity, "_signed", sign_and_count)
    return row_counts


def test_common_mutations_are_all_found_with_under_a_third_of_exact_search_rows(
    spark, signed_rows
):
    assert all(search(spark, list(COMMON_MUTATIONS.values())))
    assert all(
        search(spark, list(COMMON_MUTATIONS.values()), method=similarity.similar_pairs)
    )
    *approximate_counts, exact_count = signed_rows
    assert sum(approximate_counts) < exact_count / 3


@pytest.mark.parametrize("kind", HARD_MUTATIONS)
def test_frequent_hard_mutations_trigger_exact_search(spark, kind):
    assert all(search(spark, [HARD_MUTATIONS[kind], *COMMON_MUTATIONS.values()]))


def test_rare_hard_mutations_are_found_for_high_frequency_names(spark, signed_rows):
    mutations = [
        HARD_MUTATIONS["scattered insertions"],
        *[COMMON_MUTATIONS["two wrong letters"]] * 29,
    ]
    found = search(
        spark,
        mutations,
        weight=lambda index: 50 if index % 60 == 0 and index % 600 else 1,
    )
    assert len(signed_rows) == 2
    assert all(is_found for index, is_found in enumerate(found) if index % 300)


@pytest.mark.parametrize("share", [1 / 2, 1 / 8, 1 / 32])
def test_missed_pairs_bound_holds_with_high_probability(share):
    for total in range(1, 800, 7):
        failing_counts = (
            k
            for k in range(total + 1)
            if estimate_max_missed_pairs(k, share) < total - k
        )
        assert (
            sum(
                math.comb(total, k) * share**k * (1 - share) ** (total - k)
                for k in failing_counts
            )
            < 0.0015
        )
