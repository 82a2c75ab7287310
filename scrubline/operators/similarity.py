"""An all-pairs text similarity search built on equi-joins, with no false negatives.

The score of two texts is 200 times the length of their longest common subsequence divided by their combined length. A
score threshold bounds the insertions and deletions between two texts, which enables two lossless filters.

*Short texts* use covering masks (Pagh, SODA 2016). ``k`` edits affect at most ``k`` letters of the alphabet, and
removing those letters makes the two texts equal. Among the ``2 ** (k + 1) - 1`` codewords of a linear code, one
is zero on any ``k`` letters, so the texts match under one of that many masks. For ten or more edits, each half of the
alphabet uses its own code, since one of the halves receives at most half of the edits.

Texts that share common business terms also collide under a mask that happens to remove everything else. Such oversized
buckets are split by a second set of masks, and a third if needed. Each set has a mask that covers a true match's edits.

*Long texts* would need too many masks, so they are joined on their rarest q-grams instead; see ``rare_pieces``.

Both joins also compare letter counts, packed into a few 64-bit words, to filter most false positives inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from scrubline.operators.edit_budget import (
    EditBudget,
    with_other_prefix,
    join_within_buckets,
    with_letter_counts,
)
from scrubline.operators.frames import get_shuffle_partitions, union_all
from scrubline.operators.joins import even_join, fits_broadcast
from scrubline.operators.kernels import (
    compute_lcs_lengths,
    hashes_to_unit_interval,
    compute_masked_hashes,
)
from scrubline.operators.rare_pieces import find_qgram_candidates
from scrubline.operators.sieve import prefilter_by_join_key
from scrubline.session import run_concurrently
from scrubline.sources.storage import stage, stage_compressed

# Each code maps its cyclic sequences to the number of shifts included in the basis. The Gold codewords retain
# 12 to 20 of the 31 character classes. The half-alphabet code is a chain of BCH codes over 15 classes.
_CLASSES = 31
_GOLD_CODE = {
    "1001011001111100011011101010000": 5,
    "1111101110001010110100001100100": 5,
}
_HALF_CODE = {
    "000100110101111": 4,
    "111111111111111": 1,
    "011011011011011": 2,
    "000110001100011": 3,
}
MAX_UNSPLIT_EDITS = sum(_GOLD_CODE.values()) - 1
MAX_MASKED_EDITS = 2 * sum(_HALF_CODE.values()) - 1

_TEXTS_PER_TASK = 500
_TEXTS_PER_CHUNK = 500

# Smaller bucket IDs take less space, and collisions only add extra candidates.
_BUCKET_COUNT = 2**40 - 87


@dataclass(frozen=True)
class SearchCoverage:
    """The portion of the short-text search to run. Defaults to the full search.

    Attributes:
        edits: the maximum number of edited letters to cover, up to ``MAX_UNSPLIT_EDITS``.
        share: include only buckets whose hash, scaled to [0, 1), lies in this half-open range.
    """

    edits: int | None = None
    share: tuple[float, float] = (0, 1)


EVERYTHING = SearchCoverage()


def similar_pairs(texts: DataFrame, threshold: int = 90) -> DataFrame:
    """Return all unique pairs of texts that score at least ``threshold``, as ``id``, ``other_id`` and ``score``.

    Args:
        texts: a materialized DataFrame with a unique bigint ``id`` and a distinct, non-empty ``text``.
        threshold: an integer score from 70 to 100. Scores are rounded half-even.
    """
    return SimilaritySearch(texts, threshold).all_pairs()


class SimilaritySearch:
    """Candidate generation and verification for :func:`similar_pairs`. The ``other_id`` text is never the shorter."""

    def __init__(self, texts: DataFrame, threshold: int) -> None:
        self.budget = EditBudget(threshold)
        self.longest_short = self.budget.longest(MAX_MASKED_EDITS)
        self.texts = texts.selectExpr("id", "text", "length(text) AS size")
        self.count, self._long_count = self.texts.selectExpr(
            "count(*)", f"count_if({self._is_long})"
        ).first()
        # Each text expands to hundreds of rows, so a task must process far fewer texts than a file split holds.
        num_partitions = min(
            self.count // _TEXTS_PER_TASK + 1,
            get_shuffle_partitions(texts.sparkSession),
        )
        self._spread = self.texts.repartition(num_partitions, "id")

    def all_pairs(self) -> DataFrame:
        """Return every similar pair with its ``score``."""
        return self.confirmed(
            union_all(
                run_concurrently([self.short_candidates, self.long_candidates])
            ).distinct()
        )

    def short_candidates(self, coverage: SearchCoverage = EVERYTHING) -> DataFrame:
        """Return candidate pairs that match under a mask, covering similar pairs with at least one short text."""
        buckets_df = stage(
            build_masked_buckets(self._spread, self.budget.threshold, coverage).drop(
                "edits", "masks"
            ),
            "buckets",
        )
        return join_within_buckets(buckets_df, buckets_df, self.budget)

    def long_candidates(self) -> DataFrame:
        """Return candidate pairs covering all similar pairs of long texts."""
        return find_qgram_candidates(
            self._spread.where(self._is_long), self.budget, self._long_count
        )

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` to distinct ``candidates`` and keep those meeting the threshold, preserving extra columns."""
        candidate_ids = stage(candidates, "candidates")
        pairs = even_join(
            candidate_ids, self.texts, ["id"], "inner", spread_by=["other_id"]
        )
        pairs = even_join(
            pairs,
            with_other_prefix(self.texts),
            ["other_id"],
            "inner",
            spread_by=["id"],
            census=candidate_ids,
        )
        filtered_pairs = pairs.where(self.budget.near_sql)
        return _score_pairs(
            filtered_pairs.select(*candidate_ids.columns, "text", "other_text")
        ).where(f"score >= {self.budget.threshold}")

    @property
    def _is_long(self) -> str:
        return f"size > {self.longest_short}"


def build_covering_masks(edits: int) -> np.ndarray:
    """Build a boolean matrix of the character classes (rows) retained by each mask (columns).

    Any set of ``edits`` classes is removed by at least one mask. On either side of ``MAX_UNSPLIT_EDITS``, the masks for
    more edits include those for fewer.
    """

    def build_codewords(
        code: dict[str, int], dimensions: int, classes: slice
    ) -> np.ndarray:
        basis = [
            np.roll(list(map(int, bits)), shift)
            for bits, num_shifts in code.items()
            for shift in range(num_shifts)
        ]
        masks = np.zeros((_CLASSES, 2**dimensions - 1), bool)
        combinations = np.arange(1, 2**dimensions)[:, None] >> np.arange(dimensions) & 1
        masks[classes] = (combinations @ basis[:dimensions] % 2).T
        return masks

    if edits <= MAX_UNSPLIT_EDITS:
        return build_codewords(_GOLD_CODE, edits + 1, slice(None))
    return np.hstack(
        [
            build_codewords(_HALF_CODE, (edits + 1 + half) // 2, slice(half, -1, 2))
            for half in (0, 1)
        ]
    )


def build_masked_buckets(
    texts: DataFrame, threshold: int, coverage: SearchCoverage = EVERYTHING
) -> DataFrame:
    """Hash texts with ``id``, ``text`` and ``size`` so that two similar texts share a ``bucket`` if either is short.

    A bucket is oversized if it has more members than any member has masks. Oversized buckets are split while their
    pair count exceeds the first level's row count and splitting halves it. A cluster of true matches stops this.
    """
    budget = EditBudget(threshold)
    # The shorter text of a pair determines its mask family, so lengths near the boundary need both families.
    mask_families = [
        (0, MAX_UNSPLIT_EDITS),
        (budget.longest(MAX_UNSPLIT_EDITS), MAX_MASKED_EDITS),
    ]
    mask_families = [
        (lower_bound, budget.longest(max_edits) + max_edits, max_edits)
        for lower_bound, max_edits in mask_families
    ]
    edit_exprs = (
        f"IF(size > {lower_bound} AND size <= {upper_bound}, least({budget.edits_sql('size')}, {max_edits}), NULL)"
        for lower_bound, upper_bound, max_edits in (
            mask_families
            if coverage.edits is None
            else [(0, mask_families[-1][1], coverage.edits)]
        )
    )
    pending_df = with_letter_counts(texts, words=1).selectExpr(
        "*",
        f"explode(array_compact(array({', '.join(edit_exprs)}))) AS edits",
        "0L AS bucket",
    )
    completed_dfs = []
    max_pair_count = 0
    oversized_pair_count = 0
    for level in count():
        signatures = stage_compressed(
            _signed(pending_df, level, EVERYTHING.share if level else coverage.share),
            "buckets",
        )
        bucket_sizes = signatures.groupBy("bucket").agg(
            expr("count(*) AS members"), expr("count(*) > max(masks) AS crowded")
        )
        bucket_sizes = stage(bucket_sizes.where("members > 1"), "sizes")
        pair_counts = {
            False: 0,
            True: 0,
            **dict(
                bucket_sizes.groupBy("crowded")
                .agg(expr("sum(pow(members, 2))"))
                .collect()
            ),
        }
        if level and sum(pair_counts.values()) > oversized_pair_count / 2:
            return union_all([*completed_dfs, pending_df.drop("text")])
        oversized_pair_count = pair_counts[True]
        if oversized_pair_count and not level:
            max_pair_count = signatures.count()
        # Most rows are in singleton buckets, so filter them out before the shuffle.
        prefiltered_df = (
            signatures
            if fits_broadcast(signatures)
            else prefilter_by_join_key(signatures, bucket_sizes, col("bucket"))
        )
        collisions_df = even_join(
            prefiltered_df,
            bucket_sizes,
            ["bucket"],
            "inner",
            spread_by=["id"],
            census=signatures,
        )
        if oversized_pair_count <= max_pair_count:
            return union_all(
                [*completed_dfs, collisions_df.select(*signatures.columns)]
            )
        completed_dfs.append(
            collisions_df.where("NOT crowded").select(*signatures.columns)
        )
        pending_df = (
            collisions_df.where("crowded")
            .select(*signatures.columns)
            .join(texts.select("id", "text"), "id")
        )


def _signed(rows: DataFrame, level: int, share: tuple[float, float]) -> DataFrame:
    """Emit each row once per mask covering its ``edits``, subdividing its ``bucket`` by the masked text's hash."""
    class_order = (
        np.random.default_rng(level).permutation(_CLASSES) if level else slice(None)
    )
    masks = [
        build_covering_masks(edits)[class_order]
        for edits in range(MAX_MASKED_EDITS + 1)
    ]
    passthrough_cols = {
        name: dtype
        for name, dtype in rows.dtypes
        if name not in ("text", "bucket", "masks")
    }
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {
            **passthrough_cols,
            "masks": "int",
            "bucket": "bigint",
        }.items()
    )

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunk_ids = batch.groupby("size").cumcount() // _TEXTS_PER_CHUNK
            for (_, edits, _), chunk in batch.groupby(["size", "edits", chunk_ids]):
                hashes = compute_masked_hashes(
                    chunk["text"].tolist(), masks[edits], chunk["bucket"].to_numpy()
                )
                fractions = hashes_to_unit_interval(hashes)
                in_range = (share[0] <= fractions) & (fractions < share[1])
                repeated_cols = {
                    name: np.repeat(chunk[name].to_numpy(), in_range.sum(axis=1))
                    for name in passthrough_cols
                }
                yield pd.DataFrame(
                    {
                        **repeated_cols,
                        "masks": hashes.shape[1],
                        "bucket": hashes[in_range] % _BUCKET_COUNT,
                    }
                )

    return rows.mapInPandas(compute_signatures, schema)


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Replace ``text`` and ``other_text`` with each pair's similarity ``score``."""
    passthrough_cols = {
        name: dtype
        for name, dtype in pairs.dtypes
        if name not in ("text", "other_text")
    }
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {
            **passthrough_cols,
            "common": "int",
            "characters": "int",
        }.items()
    )

    def compute_batch_lcs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_lengths, group in batch.groupby(
                [batch["text"].str.len(), batch["other_text"].str.len()]
            ):
                lcs_lengths = compute_lcs_lengths(
                    group["text"].tolist(), group["other_text"].tolist()
                )
                yield group[list(passthrough_cols)].assign(
                    common=lcs_lengths, characters=sum(text_lengths)
                )

    return pairs.mapInPandas(compute_batch_lcs, schema).selectExpr(
        *passthrough_cols, "int(bround(200L * common / characters)) AS score"
    )
