"""Approximate similarity search that estimates its own miss rate by sampling the input.

Nearly all real duplicates differ by a few characters or by whole words, and two cheap filters find those. Most of the
cost of an exact search comes from pairs with many scattered edits. For these, the exact search runs on a small fraction
of its buckets, sampled by content hash, so each pair is found with a probability of at least that fraction regardless
of edit type. The number of pairs found only in the sample gives an upper bound on the number still missing. If that
bound exceeds the tolerance, the remaining buckets are searched as well.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, length, lit

from scrubline.operators.edit_budget import (
    PAIR_ORDER_CONDITION,
    EditBudget,
    with_other_prefix,
    filter_by_edit_budget,
    with_letter_counts,
)
from scrubline.operators.frames import union_all
from scrubline.operators.similarity import (
    MAX_MASKED_EDITS,
    SearchCoverage,
    SimilaritySearch,
)
from scrubline.session import run_concurrently
from scrubline.sources.storage import stage

# Pairs whose edits involve at most this many distinct letters (e.g. two substitutions) are always found.
USUAL_EDITS = 4

# Sample the equivalent of CHECKED_TEXTS texts' buckets, with SMALLEST_SHARE as the minimum sampling fraction.
CHECKED_TEXTS = 1000
SMALLEST_SHARE = 1 / 32

# Number of most frequent texts to match exhaustively. One missed match for a catch-all name loses a pair per row.
HEAVY_TEXTS = 100


def most_similar_pairs(
    texts: DataFrame, threshold: int = 90, tolerance: float = 0.05
) -> DataFrame:
    """Like :func:`~scrubline.operators.similarity.similar_pairs`, but up to ``tolerance`` of the pairs may be missing.

    The bound holds to three standard deviations. Results are deterministic and contain no false positives. Falls back
    to an exact search when the input is too small to benefit from sampling.

    ``texts`` must also have a ``weight`` column with the number of rows each text represents.
    """
    search = SimilaritySearch(texts, threshold)
    share = max(CHECKED_TEXTS / max(search.count, 1), SMALLEST_SHARE)
    if share > 1 / 2:
        return search.all_pairs()

    few_edit_pairs, long_pairs, sampled_pairs = run_concurrently(
        [
            lambda: search.short_candidates(SearchCoverage(edits=USUAL_EDITS)),
            search.long_candidates,
            lambda: search.short_candidates(SearchCoverage(share=(0, share))),
        ]
    )
    short_texts = texts.withColumn("size", length("text")).filter(
        f"size <= {search.longest_short + MAX_MASKED_EDITS}"
    )
    direct_pairs = [
        _find_word_deletion_pairs(short_texts, search.budget),
        _find_heavy_text_pairs(short_texts, search.budget),
    ]
    cheap_pairs = union_all([few_edit_pairs, long_pairs, *direct_pairs]).withColumn(
        "cheap", lit(True)
    )
    candidates = cheap_pairs.unionByName(
        sampled_pairs, allowMissingColumns=True
    ).groupBy("id", "other_id")
    matches = stage(
        search.confirmed(candidates.agg(expr("count(cheap) = 0 AS spotted"))), "links"
    )
    match_count, sample_only_count = matches.selectExpr(
        "count(*)", "count_if(spotted)"
    ).first()
    matches = matches.drop("spotted")
    if estimate_max_missed_pairs(sample_only_count, share) <= tolerance * match_count:
        return matches
    remaining_pairs = (
        search.short_candidates(SearchCoverage(share=(share, 1)))
        .distinct()
        .join(matches, ["id", "other_id"], "left_anti")
    )
    return matches.unionByName(search.confirmed(remaining_pairs))


def estimate_max_missed_pairs(sample_count: int, share: float) -> float:
    """Estimate an upper bound on missed pairs, given ``sample_count`` pairs found at sampling fraction ``share``.

    The missed count follows a negative binomial distribution, and its square root is approximately normal.
    """
    return (math.sqrt((sample_count + 1) * (1 - share)) + 1.6) ** 2 / share


def _find_word_deletion_pairs(texts: DataFrame, budget: EditBudget) -> DataFrame:
    """Find pairs where deleting consecutive words from one text produces the other."""
    shortened_sql = "array_join(concat(slice(words, 1, first - 1), slice(words, last + 1, size(words))), ' ')"
    deletion_variants = (
        texts.selectExpr(
            "id AS other_id", "size AS other_size", "split(text, ' ') AS words"
        )
        .selectExpr("*", "explode(sequence(1, size(words))) AS first")
        .selectExpr("*", "explode(sequence(first, size(words))) AS last")
        .selectExpr("other_id", "other_size", f"{shortened_sql} AS text")
        .filter(
            f"other_size - length(text) <= {budget.pair_edits_sql('length(text)', 'other_size')}"
        )
    )
    return deletion_variants.join(texts, "text").select("id", "other_id")


def _find_heavy_text_pairs(texts: DataFrame, budget: EditBudget) -> DataFrame:
    """Pair the top ``HEAVY_TEXTS`` texts by weight with every text that has similar letter counts."""
    heavy_hitters = (
        texts.filter("weight > 1").orderBy(desc("weight"), "id").limit(HEAVY_TEXTS)
    )
    max_edits_sql = budget.edits_sql("other_size")
    sizes_sql = f"explode(sequence(other_size - {max_edits_sql}, other_size + {max_edits_sql})) AS size"
    heavy_hitters_by_size = with_other_prefix(
        with_letter_counts(heavy_hitters, words=2)
    ).selectExpr("*", sizes_sql)
    pairs = (
        with_letter_counts(texts, words=2)
        .join(broadcast(heavy_hitters_by_size), "size")
        .filter("id <> other_id")
    )
    return filter_by_edit_budget(pairs, budget).selectExpr(
        f"IF({PAIR_ORDER_CONDITION}, id, other_id) AS id",
        f"IF({PAIR_ORDER_CONDITION}, other_id, id) AS other_id",
    )
