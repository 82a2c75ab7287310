"""Similarity search helpers: deduplicate documents into one *node* per shingle set and map results back to them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    monotonically_increasing_id,
    struct,
)

from scrubline.llm.arrays import unflatten_strings, find_equal_runs, flatten_strings
from scrubline.llm.columns import document_key, filter_by_keys, expand_struct
from scrubline.llm.signatures import compute_shingle_sets
from scrubline.llm.tasks import Columns, map_batches, apply_text_udf, slice_text_batches
from scrubline.operators.components import connected_components
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

_LINKS_PER_TASK = 100_000


@dataclass(frozen=True)
class DistinctShingleSets:
    """The documents of a corpus, grouped by shingle set.

    Attributes:
        texts: the key and ``text`` of every document.
        rows: the key of every document, also as the sortable struct ``own``, with its ``size`` and ``fingerprint``.
        nodes: one row per distinct non-empty set, with its ``node`` id, ``first`` document and ``sketch``.
    """

    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, sketch: Column) -> DistinctShingleSets:
        """Build from keyed texts in one scan. The ``sketch`` struct must include ``size`` and ``fingerprint``."""
        sketches = stage(expand_struct(texts, sketch).drop("text"), "sketches")
        fields = [
            name
            for name in sketches.columns
            if name not in (*document_key(), "fingerprint")
        ]
        rows = sketches.withColumn(
            "own", expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash)")
        )
        by_fingerprint = rows.filter("size > 0").groupBy("fingerprint")
        nodes = by_fingerprint.agg(
            F.min("own").alias("first"), first(struct(*fields)).alias("sketch")
        )
        return cls(
            texts,
            rows,
            stage(nodes.withColumn("node", monotonically_increasing_id()), "nodes"),
        )

    def with_texts(self, nodes: DataFrame) -> DataFrame:
        """Add the ``text`` of each node's first document to the staged ``nodes``. Only those texts are shuffled."""
        keyed_nodes = nodes.selectExpr("*", "first.doc_id", "first.text_hash")
        join_keys = {name: col(name) for name in document_key()}
        matched_texts = (
            filter_by_keys(self.texts, join_keys, keyed_nodes)
            .dropDuplicates(list(join_keys))
            .alias("t")
        )
        join_condition = expr("t.doc_id <=> n.doc_id AND t.text_hash = n.text_hash")
        return matched_texts.join(keyed_nodes.alias("n"), join_condition).select(
            *nodes.columns, "text"
        )

    def groups(self, components: DataFrame) -> DataFrame:
        """Return each document's key, ``n_shingles``, ``component_id`` and ``leads``.

        ``component_id`` is the smallest document id in the component, and ``leads`` flags its representative.
        """
        assignments = with_component(self.nodes.drop("sketch"), components)
        leaders = assignments.groupBy("component").agg(F.min("first").alias("leader"))
        node_leaders = even_join(
            assignments,
            leaders,
            ["component"],
            "inner",
            spread_by=["node"],
            census=components,
        )
        return even_join(
            self.rows, node_leaders, ["fingerprint"], spread_by=["doc_id", "text_hash"]
        ).selectExpr(
            "doc_id",
            "text_hash",
            "size AS n_shingles",
            "ifnull(leader, own).doc_id AS component_id",
            "ifnull(leader = own, true) AS leads",
        )


def to_fraction(similarity: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction, so rounding error cannot reject pairs exactly at the threshold."""
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    return Fraction(similarity).limit_denominator(10_000)


def is_similar(diff_size: Column, total_size: Column, threshold: Fraction) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given the symmetric difference size and summed set sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return diff_size * (denominator + numerator) <= total_size * (
        denominator - numerator
    )


def find_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of staged edges. Batches are contracted separately, so full ones save passes."""
    return connected_components(
        edges.coalesce(math.ceil((edges.count() or 1) / _LINKS_PER_TASK))
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node, defaulting to the node itself if it is not in ``components``."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the rows whose ``node`` appears in the staged table ``nodes``."""
    return filter_by_keys(df, {"node": col("node")}, nodes)


def pack_shingles(text: Column, shingle: int) -> Column:
    """Pack the hashes of a text's distinct shingles into one binary value."""

    def pack(texts: pa.Array) -> Columns:
        shingles, sizes = compute_shingle_sets(texts, shingle)
        return [unflatten_strings(shingles, 8 * np.r_[0, np.cumsum(sizes)])]

    return apply_text_udf(pack, "shingles binary", text)["shingles"]


def unpack_shingles(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_shingles` into a flat array of hashes and the size of each set."""
    data, offsets = flatten_strings(packed)
    return data.copy().view(np.int64), np.diff(offsets) // 8


def prune_isolated_members(
    members: DataFrame, group_col: str, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Remove the members of oversized groups that provably have no edge to another component in their group.

    A shared template or a large nearby cluster of duplicates can group otherwise dissimilar documents. A shingle unique
    to one component differs in every cross-component comparison, so a document with too many of them can be skipped.

    Args:
        members: a staged table with ``group_col``, ``node``, ``component`` and ``main``, the component left unpruned.
        sets: a staged table with one row per ``node`` and its packed ``shingles``.
    """
    nodes = (
        members.groupBy("node", "component")
        .agg(expr("any(component <> main) AS outside"))
        .join(sets, "node")
    )
    owners = stage(
        map_batches(nodes, _owners, "shingle bigint, component bigint, node bigint"),
        "shingles",
    )
    is_common_expr = (
        "any(component IS NULL) OR min(component) < max(component) AS common"
    )
    common = owners.groupBy("shingle").agg(expr(is_common_expr)).filter("common")
    exclusive = even_join(
        owners.filter("node IS NOT NULL"),
        common,
        ["shingle"],
        "left_anti",
        spread_by=["node"],
    )

    node_stats = sets.selectExpr("node", "length(shingles) DIV 8 AS own")
    node_stats = node_stats.join(exclusive.groupBy("node").count(), "node", "left")
    node_stats = node_stats.selectExpr(
        "node", "own", "own - ifnull(count, 0) AS shareable"
    )
    member_stats = stage(members.join(node_stats, "node"), "crowd")
    min_sizes = member_stats.groupBy(group_col).agg(F.min("own").alias("smallest"))
    total_size = col("own") + greatest("smallest", "shareable")
    joined = even_join(
        member_stats, min_sizes, [group_col], "inner", spread_by=["node"]
    )
    return joined.filter(
        is_similar(total_size - 2 * col("shareable"), total_size, threshold)
    ).select(*members.columns)


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the shingles of each batch slice with their component, or null if they occur in multiple components.

    A single-component shingle gets one row per ``outside`` node that contains it. If there is no such node, or the
    shingle occurs in multiple components, it gets one row with a null node.
    """
    for batch in slice_text_batches(batches, column="shingles"):
        shingles, sizes = unpack_shingles(batch["shingles"])
        order = np.argsort(shingles)
        shingles, rows = shingles[order], np.repeat(np.arange(len(batch)), sizes)[order]
        components, nodes, is_outside = (
            batch[name].to_numpy(zero_copy_only=False)[rows]
            for name in ("component", "node", "outside")
        )
        starts, counts = find_equal_runs(shingles)
        is_common = np.minimum.reduceat(components, starts) < np.maximum.reduceat(
            components, starts
        )
        emit_node = is_outside & ~np.repeat(is_common, counts)
        yield shingles[emit_node], components[emit_node], nodes[emit_node]
        starts, is_common = starts[~emit_node[starts]], is_common[~emit_node[starts]]
        yield shingles[starts], pa.array(components[starts], mask=is_common), pa.nulls(
            len(starts), pa.int64()
        )
