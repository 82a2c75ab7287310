"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Documents with the same shingle set form one *node*. Two nodes are linked if their signatures are within the index
radius and their full sets meet the similarity threshold. The result is exactly the connected components of all such
links, even though a pair is skipped once its nodes are known to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, col, lit, struct, zip_with

from scrubline.llm.columns import (
    document_key,
    select_keyed_texts,
    filter_by_keys,
    unique_column_name,
)
from scrubline.llm.distinct_sets import (
    DistinctShingleSets,
    filter_by_nodes,
    to_fraction,
    find_components,
    is_similar,
    pack_shingles,
    prune_isolated_members,
)
from scrubline.llm.hamming_index import (
    contested_members,
    crossing_pairs,
    sample_nearest_pairs,
    find_unresolved_members,
    build_star_buckets,
    star_pairs,
)
from scrubline.llm.signatures import SignatureLayout, compute_shingle_sets
from scrubline.llm.tasks import Columns, map_batches, slice_text_batches
from scrubline.operators.joins import even_join
from scrubline.session import run_concurrently
from scrubline.sources.storage import stage, stage_result

# Counting a document's shingles costs about as much as this many sketch comparisons.
CROWDED = 250

# Sampling needs an extra pass, which costs more than comparing all tiles of a bucket up to this size.
WORTH_SAMPLING = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 5,
    similarity: float = 0.8,
    layout: SignatureLayout | None = None,
) -> DataFrame:
    """Group documents into the connected components of their near-duplicate graph.

    Args:
        shingle: number of words per shingle. Words are split on ASCII whitespace, and A to Z are lowercased.
        similarity: minimum Jaccard similarity (inclusive) for two shingle sets to be linked.
        layout: the index layout. By default, the false negative rate at the threshold is below one in a million.

    Returns:
        One row per input row, with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in its
        group) and ``leads``, which is true for the group's first row by id then text hash, and its exact duplicates.

        A text with fewer than ``shingle`` words is a single shingle. A text that is null or has no words has no
        shingles and forms its own group. Long texts are not truncated. Rows are grouped by text even if their id is
        duplicated or null; null ids sort last. Other columns are not read, and empty input returns no rows.
    """
    search = _NearDuplicateSearch(
        shingle,
        to_fraction(similarity),
        layout or SignatureLayout.for_similarity(similarity),
    )
    return stage_result(
        docs.sparkSession, "groups", partial(search.groups, select_keyed_texts(docs))
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep only the first row of each group from :func:`find_near_duplicate_groups`, with all columns unchanged."""
    duplicate_keys = stage(
        groups.filter("leads").groupBy(*document_key()).count().filter("count > 1"),
        "repeated",
    )
    excluded_keys = groups.filter("NOT leads").unionByName(
        duplicate_keys, allowMissingColumns=True
    )
    unique_docs = filter_by_keys(docs, document_key(), excluded_keys, "left_anti")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    duplicate_docs = filter_by_keys(docs, document_key(), duplicate_keys).withColumn(
        key_col, struct(*document_key().values())
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))


@dataclass(frozen=True)
class _Candidates:
    """Staged ``sketches`` and ``texts`` of the nodes to compare, keyed by ``node``."""

    sketches: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, shingle_sets: DistinctShingleSets, members: DataFrame) -> _Candidates:
        nodes = stage(filter_by_nodes(shingle_sets.nodes, members), "candidates")
        return cls(
            nodes.select("node", "sketch"),
            stage(shingle_sets.with_texts(nodes).select("node", "text"), "texts"),
        )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    shingle: int
    similarity: Fraction
    layout: SignatureLayout

    def groups(self, texts: DataFrame) -> DataFrame:
        shingle_sets = DistinctShingleSets.of(
            texts, self.layout.sketch(col("text"), self.shingle)
        )
        signatures = shingle_sets.nodes.select("node", "sketch.signature")
        components = self._link_stars(
            shingle_sets, build_star_buckets(signatures, self.layout)
        )
        return shingle_sets.groups(
            self._link_rest(
                shingle_sets,
                contested_members(signatures, components, self.layout),
                components,
            )
        )

    def _link_stars(
        self, shingle_sets: DistinctShingleSets, members: DataFrame
    ) -> DataFrame:
        candidates, pairs = run_concurrently(
            [
                lambda: _Candidates.of(shingle_sets, members.filter("primary")),
                lambda: stage(star_pairs(members), "pairs"),
            ]
        )
        close_pairs = _join_pair_values(pairs, candidates.sketches).filter(
            self._close(col("left_sketch"), col("right_sketch"))
        )
        return find_components(self._confirmed(close_pairs, candidates.texts))

    def _link_rest(
        self,
        shingle_sets: DistinctShingleSets,
        members: DataFrame,
        components: DataFrame,
    ) -> DataFrame:
        candidates = _Candidates.of(shingle_sets, members)
        is_hot_bucket = col("outsiders") > CROWDED
        hot_members, components = self._thinned(
            members.filter(is_hot_bucket), components, candidates
        )
        unresolved = stage(
            members.filter(~is_hot_bucket)
            .unionByName(hot_members)
            .join(candidates.sketches, "node"),
            "unsettled",
        )
        pairs = crossing_pairs(unresolved, self.layout, self._close)
        return _merge_components(components, self._confirmed(pairs, candidates.texts))

    def _thinned(
        self, hot_members: DataFrame, components: DataFrame, candidates: _Candidates
    ) -> tuple[DataFrame, DataFrame]:
        """Shrink hot buckets at linear cost, and return the remaining members and the updated components.

        This resolves most members outside a bucket's main component. Those with too many unique shingles are pruned.
        Those with many links are connected by sampling, which repeats as long as each round halves the number pending.
        """
        if hot_members.isEmpty():
            return hot_members, components
        shingles = pack_shingles(col("text"), self.shingle).alias("shingles")
        shingle_sets = stage(
            filter_by_nodes(candidates.texts, hot_members).select("node", shingles),
            "sets",
        )
        hot_members = find_unresolved_members(
            stage(
                prune_isolated_members(
                    hot_members, "bucket", shingle_sets, self.similarity
                ),
                "crowd",
            ),
            components,
        )
        previous_count = math.inf
        is_pending = (
            f"size > {WORTH_SAMPLING} AND outsiders > {CROWDED} AND component <> main"
        )
        while (
            0
            < (pending_count := hot_members.filter(is_pending).count())
            <= previous_count / 2
        ):
            members_with_sketches = stage(
                hot_members.join(candidates.sketches, "node"), "crowd"
            )
            pairs = sample_nearest_pairs(
                members_with_sketches, self.layout, self._close, draw=pending_count
            )
            components = _merge_components(
                components, self._confirmed(pairs, candidates.texts)
            )
            previous_count = pending_count
            hot_members = find_unresolved_members(hot_members, components)
        return hot_members, components

    def _close(self, one: Column, other: Column) -> Column:
        """Check whether two sketches are within the Hamming radius and their sets could meet the similarity threshold.

        Shared shingles cancel out of the parity bitmaps, so differing bits give a lower bound on differing shingles.
        """
        xor_bit_counts = zip_with(
            one["parity"],
            other["parity"],
            lambda left, right: bit_count(left.bitwiseXOR(right)),
        )
        differing_bits = aggregate(
            xor_bit_counts, lit(0), lambda total, count: total + count
        )
        total_size = one["size"] + other["size"]
        return (
            is_similar(F.abs(one["size"] - other["size"]), total_size, self.similarity)
            & is_similar(differing_bits, total_size, self.similarity)
            & (
                self.layout.distance(one["signature"], other["signature"])
                <= self.layout.radius
            )
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidate pairs on their full shingle sets, and stage those that meet the similarity threshold."""
        pairs = stage(pairs.select("left", "right"), "pairs")
        if pairs.isEmpty():
            return pairs
        candidate_texts = filter_by_nodes(
            texts, pairs.selectExpr("explode(array(left, right)) AS node")
        )
        pairs_with_texts = _join_pair_values(pairs, candidate_texts).withColumnRenamed(
            "left_text", "text"
        )
        compare_sets = partial(_compare_shingle_sets, shingle=self.shingle)
        comparisons = map_batches(
            pairs_with_texts,
            compare_sets,
            "left bigint, right bigint, differing bigint, sizes bigint",
        )
        links = comparisons.filter(
            is_similar(col("differing"), col("sizes"), self.similarity)
        )
        return stage(links.select("left", "right"), "links")


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    return components if links.isEmpty() else find_components(components.union(links))


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the single value per ``node`` in ``values`` onto the ``left`` and ``right`` nodes of staged ``pairs``."""
    joined = pairs
    for side, other_side in (("right", "left"), ("left", "right")):
        side_values = values.toDF(side, f"{side}_{values.columns[1]}")
        joined = even_join(
            joined, side_values, [side], "inner", spread_by=[other_side], census=pairs
        )
    return joined


def _compare_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        texts = pa.concat_arrays(
            [batch["text"], batch["right_text"]]
        ).dictionary_encode()
        shingles, sizes = compute_shingle_sets(texts.dictionary, shingle)
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        left_indices, right_indices = texts.indices.to_numpy().reshape(2, -1)
        diff_counts = [
            len(np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True))
            for i, j in zip(left_indices, right_indices)
        ]
        yield batch["left"], batch["right"], diff_counts, sizes[left_indices] + sizes[
            right_indices
        ]
