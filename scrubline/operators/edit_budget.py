"""Edit distance bounds derived from a similarity threshold, and the candidate join that applies them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scrubline.functions.text import quoted_list
from scrubline.operators.joins import SAMPLE_FRACTION, salted_join

# The 32 characters used by the letter count filter.
_COUNTED_CHARS = "abcdefghijklmnopqrstuvwxyz 01234"

# Canonical pair order: shorter text first, with ties broken by id.
PAIR_ORDER_CONDITION = "size < other_size OR (size = other_size AND id < other_id)"


@dataclass(frozen=True)
class EditBudget:
    """Bounds on the insertions and deletions allowed by ``threshold``, including half a point for score rounding."""

    threshold: int

    def __post_init__(self) -> None:
        if not 70 <= self.threshold <= 100:
            raise ValueError(
                f"threshold must be between 70 and 100, not {self.threshold}"
            )

    @property
    def slack(self) -> int:
        """The number of edits allowed per 200 characters of combined text length."""
        return 201 - 2 * self.threshold

    @property
    def growth(self) -> float:
        """The maximum length ratio between two matching texts."""
        return (200 + self.slack) / (200 - self.slack)

    @property
    def near_sql(self) -> str:
        """A SQL predicate that holds for any similar ``text`` and ``other_text``, given ``size`` and ``other_size``.

        Levenshtein distance never exceeds insertions plus deletions, and passing a bound lets the JVM exit early.
        """
        return f"levenshtein(text, other_text, {self.pair_edits_sql('size', 'other_size')}) >= 0"

    def edits_sql(self, length: str) -> str:
        """Return SQL for the maximum edits between a text and any match, assuming the longest possible match."""
        return f"int({2 * self.slack}L * {length} DIV {200 - self.slack})"

    def pair_edits_sql(self, length: str, other_length: str) -> str:
        """Return SQL for the maximum edits allowed between two texts of the given lengths."""
        return f"int({self.slack}L * ({length} + {other_length}) DIV 200)"

    def longest(self, max_edits: int) -> int:
        """Return the maximum text length whose edit budget does not exceed ``max_edits``."""
        return ((max_edits + 1) * (200 - self.slack) - 1) // (2 * self.slack)


def with_letter_counts(texts: DataFrame, words: int) -> DataFrame:
    """Add bit-packed letter counts as ``counts_<n>``. Counts are Johnson-coded, so an edit flips at most one bit."""
    bits_per_char = 64 * words // len(_COUNTED_CHARS)
    unary_sql = f"(shiftleft(1L, (size - length(replace(text, letter))) % {2 * bits_per_char}) - 1)"
    pack_sql = f"(word, letter) -> shiftleft(word, {bits_per_char}) | (({unary_sql} ^ shiftright({unary_sql}, {bits_per_char})) & {2**bits_per_char - 1})"
    return texts.selectExpr(
        "*",
        *(
            f"aggregate(array({quoted_list(_COUNTED_CHARS[n::words])}), 0L, {pack_sql}) AS counts_{n}"
            for n in range(words)
        ),
    )


def join_within_buckets(
    shorter_df: DataFrame, longer_df: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return ``id`` and ``other_id`` for rows that share a ``bucket`` and pass the length and letter count filters.

    ``shorter_df`` should be materialized. Its skewed buckets are salted to spread them across tasks. Rows that include
    their ``text`` are also filtered by edit distance inside the join.
    """
    sample = shorter_df.sample(SAMPLE_FRACTION, seed=0)
    pairs = salted_join(
        shorter_df,
        with_other_prefix(longer_df),
        ["bucket"],
        "inner",
        spread_by=["id"],
        sample=sample,
    )
    pairs = filter_by_edit_budget(pairs.filter(PAIR_ORDER_CONDITION), budget)
    if "text" in pairs.columns:
        pairs = pairs.filter(f"({budget.near_sql}) IS NOT FALSE")
    return pairs.select("id", "other_id")


def filter_by_edit_budget(pairs: DataFrame, budget: EditBudget) -> DataFrame:
    """Keep pairs whose differences in length and letter counts are within the edit budget."""
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other_{name})"
        for name in pairs.columns
        if name.startswith("counts_")
    )
    return pairs.filter(
        f"greatest(abs(other_size - size), {hamming_sql}) <= {budget.pair_edits_sql('size', 'other_size')}"
    )


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column except ``bucket`` with ``other_``, for use as the right side of a pair join."""
    return df.toDF(
        *(column if column == "bucket" else f"other_{column}" for column in df.columns)
    )
