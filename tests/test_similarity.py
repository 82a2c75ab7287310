"""Check the similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
import random
import string
from fractions import Fraction

import numpy as np
import pytest

from scrubline.matching.queries import supplier_fuzzy_pairs, supplier_fuzzy_pairs_approx
from scrubline.operators import rare_pieces
from scrubline.operators.edit_budget import EditBudget
from scrubline.operators.kernels import compute_lcs_lengths
from scrubline.operators.similarity import (
    MAX_MASKED_EDITS,
    build_covering_masks,
    build_masked_buckets,
    similar_pairs,
)
from scrubline.sources.tables import SUPPLIERS
from tests.support import collect_tuples, write_tables

LETTERS = string.ascii_lowercase + string.digits + " đ😀"


def lcs_length_dp(left: str, right: str) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row = list(row)
        for n, b in enumerate(right):
            row[n + 1] = prev_row[n] + 1 if a == b else max(prev_row[n + 1], row[n])
    return row[-1]


def lcs_length_bit_parallel(left: str, right: str) -> int:
    """Compute LCS length with the bit-vector algorithm of Crochemore et al. (2001), fast enough to run on all pairs."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = unmatched = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


def reference_similar_pairs(
    texts: list[str], threshold: int
) -> list[tuple[int, int, int]]:
    scored_pairs = (
        (i, j, round(Fraction(200 * lcs_length_bit_parallel(a, b), len(a + b))))
        for (i, a), (j, b) in itertools.combinations(enumerate(texts), 2)
        if 200 * min(len(a), len(b)) >= (threshold - 1) * len(a + b)
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def collect_similar_pairs(
    spark, texts: list[str], threshold: int
) -> list[tuple[int, int, int]]:
    pairs = collect_tuples(
        similar_pairs(
            spark.createDataFrame(list(enumerate(texts)), "id bigint, text string"),
            threshold,
        )
    )
    return sorted((min(i, j), max(i, j), score) for i, j, score in pairs)


def generate_random_words(rng: random.Random, *lengths: int) -> str:
    return " ".join(
        "".join(rng.choices("abdefgijklmoqrsuvwxz", k=length)) for length in lengths
    )


def families(threshold: int) -> list[str]:
    """Generate strings of varying length, each with variants near the maximum edit distance for ``threshold``."""
    rng = random.Random(threshold)
    texts = {"a" * length for length in range(1, 60, 4)}
    for length in [*range(1, 64), *range(80, 92), 250]:
        base = rng.choices(LETTERS, k=length)
        max_edits = round(length * (201 - 2 * threshold) / (threshold - 0.5))
        for delete_prob in (0, 0, 0.3, 0.5, 0.5, 1):
            variant = list(base)
            for _ in range(rng.randint(max(max_edits - 2, 0), max_edits)):
                if variant and rng.random() < delete_prob:
                    del variant[rng.randrange(len(variant))]
                else:
                    variant.insert(rng.randint(0, len(variant)), rng.choice(LETTERS))
            texts.add("".join(variant))
        padding = rng.choices(LETTERS, k=max(max_edits - 1, 0))
        texts.update(map("".join, [base, padding + base, base + padding]))
    return sorted(texts - {""})


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("abc ", k=rng.randrange(90))) for _ in range(2)
        )
        expected = lcs_length_dp(left, right)
        assert (
            lcs_length_bit_parallel(left, right)
            == compute_lcs_lengths([left], [right])[0]
            == expected
        )


def test_at_least_one_covering_mask_excludes_all_edited_characters():
    rng = np.random.default_rng(0)
    assert (
        12 <= build_covering_masks(9).sum(axis=0).min()
        and build_covering_masks(9).sum(axis=0).max() <= 20
    )
    for edits in range(MAX_MASKED_EDITS + 1):
        masks = build_covering_masks(edits)
        for _ in range(200):
            assert (
                not masks[rng.choice(len(masks), edits, replace=False)]
                .any(axis=0)
                .all()
            )


@pytest.mark.parametrize("threshold", [75, 90, 97])
def test_similarity_join_matches_brute_force(spark, threshold):
    texts = families(threshold)
    expected = reference_similar_pairs(texts, threshold)
    assert len(expected) > 200
    assert collect_similar_pairs(spark, texts, threshold) == expected


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    rng = random.Random(1)
    texts = sorted(
        {
            f"thuc pham {generate_random_words(rng, rng.randint(2, 4))}"
            for _ in range(700)
        }
    )
    assert collect_similar_pairs(spark, texts, 90) == reference_similar_pairs(texts, 90)


def meetings(spark, count: int, prefix: str, *word_lengths: int) -> int:
    """Count candidate pairs in the bucket self-join for names that share only a prefix of industry terms."""
    rng = random.Random(1)
    names = (
        " ".join(
            [prefix, *("".join(rng.choices(LETTERS[:26], k=n)) for n in word_lengths)]
        )
        for _ in range(count)
    )
    names_df = spark.createDataFrame(
        list(enumerate(names)), "id bigint, text string"
    ).selectExpr("*", "len(text) AS size")
    return (
        build_masked_buckets(names_df, 90)
        .groupBy("bucket")
        .count()
        .selectExpr("sum(count * count)")
        .first()[0]
    )


def test_candidate_count_grows_subquadratically_with_shared_prefix(spark):
    assert meetings(spark, 32_000, "thuc pham", 7) < 8**1.5 * meetings(
        spark, 4000, "thuc pham", 7
    )


def test_long_shared_prefix_does_not_make_every_pair_a_candidate(spark):
    assert meetings(spark, 2000, "thuong mai dich vu xuat nhap khau", 9, 9) < math.comb(
        2000, 2
    )


COMMON_TRADE_WORDS = "thuong mai dich vu xuat nhap khau dau tu phat trien ky thuat co dien lanh va vat lieu xay dung"


def make_long_name_variants(threshold: int, gaps: int) -> list[str]:
    """Generate long names with and without a shared prefix, plus variants that alter as many q-grams as possible."""
    rng, texts = random.Random(threshold), set()
    widths, offsets = {1: ((4, 6), (1, 3)), 2: ((5, 7), (0, 2, 4))}[gaps]
    min_length = EditBudget(threshold).longest(MAX_MASKED_EDITS) + 1
    for length in range(min_length, min_length + 90, 3):
        base = [
            *COMMON_TRADE_WORDS[: rng.choice([0, 33, 78])],
            *rng.choices(LETTERS, k=length),
        ][:length]
        for delete_prob, width in itertools.product((0, 0.5, 1), widths):
            variant, starts = list(base), rng.sample(
                range(0, length - width + 1, width), length // width
            )
            for position in (start + offset for start in starts for offset in offsets):
                last_valid_variant = "".join(variant)
                variant[position] = (
                    "" if rng.random() < delete_prob else "_" + variant[position]
                )
                common_length = sum(map(bool, variant))
                if 400 * common_length < (2 * threshold - 1) * (
                    length + len("".join(variant))
                ):
                    break
            texts.update(["".join(base), last_valid_variant])
        padding = "_" * int(length * (EditBudget(threshold).growth - 1))
        texts.update([padding + "".join(base), "".join(base) + padding])
    return sorted(texts)


@pytest.mark.parametrize("threshold", [90, 95])
@pytest.mark.parametrize("gaps", [1, 2])
def test_rare_qgram_blocking_finds_all_long_name_pairs(
    spark, monkeypatch, threshold, gaps
):
    def force_qgram_keys(keys_df):
        return original_rarest(keys_df.filter("width > 0"))

    original_rarest = rare_pieces._rarest
    monkeypatch.setattr(rare_pieces, "_rarest", force_qgram_keys)
    monkeypatch.setattr(rare_pieces, "FEW_TEXTS", 0)
    monkeypatch.setattr(rare_pieces, "WIDTHS", {gaps: rare_pieces.WIDTHS[gaps]})
    texts = make_long_name_variants(threshold, gaps)
    expected = reference_similar_pairs(texts, threshold)
    assert len(expected) > 200
    assert collect_similar_pairs(spark, texts, threshold) == expected


def test_finds_all_pairs_when_shared_prefix_dominates_long_names(spark):
    rng = random.Random(1)
    texts = [
        f"{COMMON_TRADE_WORDS[:88]} {generate_random_words(rng, 9, 9)}"
        for _ in range(rare_pieces.FEW_TEXTS + 1)
    ]
    assert (
        collect_similar_pairs(spark, texts, 90)
        == reference_similar_pairs(texts, 90)
        != []
    )


def make_long_names(spark, count: int, own_words: int):
    """Create a DataFrame of 108-character names that share a prefix of industry terms."""
    rng = random.Random(1)
    names = (
        f"{COMMON_TRADE_WORDS[: 108 - 10 * own_words]} {generate_random_words(rng, *[9] * own_words)}"
        for _ in range(count)
    )
    return spark.createDataFrame(
        list(enumerate(names)), "id bigint, text string"
    ).selectExpr("*", "len(text) AS size")


def count_long_name_candidates(spark, count: int, own_words: int) -> int:
    """Count candidate pairs in the q-gram bucket join for names from :func:`make_long_names`."""
    names_df = make_long_names(spark, count, own_words)
    probe_counts_df, index_counts_df = (
        df.groupBy("bucket").count()
        for df in rare_pieces.build_qgram_buckets(names_df, EditBudget(90))
    )
    return (
        probe_counts_df.toDF("bucket", "sought")
        .join(index_counts_df, "bucket")
        .selectExpr("sum(sought * count)")
        .first()[0]
    )


def test_long_name_candidate_count_grows_subquadratically_with_shared_prefix(spark):
    assert count_long_name_candidates(
        spark, 2000, own_words=8
    ) < 6 * count_long_name_candidates(spark, 500, own_words=8)


def test_two_gap_qgrams_prune_candidates_when_nearly_half_of_name_is_shared(
    spark, monkeypatch
):
    monkeypatch.setattr(rare_pieces, "FEW_TEXTS", 0)
    assert count_long_name_candidates(spark, 500, own_words=6) < 0.4 * 500**2


def test_finds_all_pairs_when_names_select_different_qgrams(spark, monkeypatch):
    monkeypatch.setattr(rare_pieces, "FEW_TEXTS", 12)
    rng, texts = random.Random(2), set()
    for own_words in (4, 6, 8) * 40:
        name = [
            *f"{COMMON_TRADE_WORDS[: 108 - 10 * own_words]} {generate_random_words(rng, *[9] * own_words)}"
        ]
        texts.add("".join(name))
        for position in rng.sample(range(108 - 10 * own_words, 108), 21):
            name[position] = rng.choice(["", f"😀{name[position]}"])
        texts.add("".join(name))
    expected = reference_similar_pairs(sorted(texts), 90)
    assert (
        len(expected) >= 120
        and collect_similar_pairs(spark, sorted(texts), 90) == expected
    )


def test_candidate_count_without_rare_qgrams_does_not_exceed_cross_join(spark):
    assert count_long_name_candidates(spark, 500, own_words=3) <= 500**2


@pytest.mark.parametrize(("own_words", "most"), [(3, 0.1), (4, 0)])
def test_join_prunes_false_positives_for_names_without_rare_qgrams(
    spark, own_words, most
):
    count = rare_pieces.FEW_TEXTS + 100
    candidates_df = rare_pieces.find_qgram_candidates(
        make_long_names(spark, count, own_words), EditBudget(90), count
    )
    assert candidates_df.count() <= most * math.comb(count, 2)


def test_approximate_search_handles_added_words_removed_words_and_typos(
    spark, tmp_path
):
    rng, names = random.Random(1), []
    for word_count in (3, 7, 14) * 10:
        base = generate_random_words(rng, *[8] * word_count)
        mistyped = (
            "".join(
                "z" if position % 14 == 3 else letter
                for position, letter in enumerate(base)
            )
            + "z"
        )
        names += [
            base,
            f"{base} {generate_random_words(rng, 2 * word_count - 1)}",
            base[: -word_count - 1].strip(),
            mistyped,
        ]
    suppliers = [
        {"row_original": n, "supplier_id": "S", "supplier_name": name}
        for n, name in enumerate(names)
    ]
    pairs_df = supplier_fuzzy_pairs_approx(
        spark, write_tables(tmp_path, {SUPPLIERS: suppliers})
    )
    assert collect_tuples(
        pairs_df, "earlier_row", "later_row", "score"
    ) == reference_similar_pairs(names, 90)


def test_rejects_threshold_below_minimum(spark):
    with pytest.raises(ValueError, match="between 70 and 100"):
        similar_pairs(spark.range(1), threshold=50)


def test_approximate_search_has_high_recall_and_no_false_positives(spark, data_dir):
    exact_pairs = set(
        collect_tuples(supplier_fuzzy_pairs(spark, str(data_dir / "sf0.01")))
    )
    approx_pairs = collect_tuples(
        supplier_fuzzy_pairs_approx(spark, str(data_dir / "sf0.01"))
    )
    missed_pairs = exact_pairs - set(approx_pairs)
    assert (
        len(approx_pairs) == len(set(approx_pairs)) and set(approx_pairs) <= exact_pairs
    )
    assert all(pair[-1] < 100 for pair in missed_pairs)
    assert len(missed_pairs) <= 0.05 * sum(pair[-1] < 100 for pair in exact_pairs)
