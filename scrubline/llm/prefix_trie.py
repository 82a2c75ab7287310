"""Build a prefix trie of conversations and measure the savings from storing or computing each shared prefix once.

Turns are dictionary-encoded, so no text is shuffled. Conversations are sorted by their turn id sequences and split
into evenly sized ranges regardless of prefix boundaries. This avoids skew: a first turn or whole conversation shared
by a third of the data is spread over many tasks. Each shard of a range builds its own tree; see ``ternary_tree``.
Only the nodes on a shard's first and last paths need to be merged across shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    length,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
)

from scrubline.llm.columns import text_of
from scrubline.llm.tasks import Columns, map_batches
from scrubline.llm.ternary_tree import NODE_SCHEMA, Path, TernaryTree
from scrubline.operators.joins import even_join
from scrubline.operators.running import SLICE, slice_by_range
from scrubline.sources.storage import stage, stage_result

# Conversations are added to a shard until it reaches this many turns, which bounds the size of its tree.
SHARD_TURNS = 100_000

_NODE_METRICS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    Attributes:
        nodes: keyed by ``conv_id`` (the smallest member id) and ``depth``, with ``parent_conv_id`` (null for the
            root), ``turn_id`` (the last turn), ``n_convs`` (the member count) and ``n_children``. Two metrics cover
            the subtree, including the node itself: ``n_leaves``, and ``saved_tokens``, the code points saved by
            keeping only one copy of each node's last turn.
        ends: one row per conversation (``member``), with the ``conv_id`` and ``depth`` of its terminal node.
        turns: the dictionary mapping each distinct turn's ``digest`` (see :func:`turn_digest`) to its ``turn_id``.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there.

        SHA-256 cannot be parallelized, so each node's ids are streamed through a single task, one batch at a time.
        """
        key_cols = ["conv_id", "depth"]
        sorted_ends = (
            self.ends.select(*key_cols, "member")
            .repartition(*key_cols)
            .sortWithinPartitions(*key_cols, "member")
        )
        digests = map_batches(
            sorted_ends,
            _compute_digests,
            "conv_id bigint, depth bigint, ends_sha256 string",
        )
        return self.nodes.join(digests, key_cols, "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Args:
        conversations: optional table with ``conv_id``, used to include conversations that have no turns. These are
            members of the root only.
        shard_turns: target number of turns per shard. Does not affect the result.

    Turns are equal if their role and text match, treating null as empty. They are ordered by ``turn``, nulls first,
    with ties broken by digest. A duplicate row counts as an additional turn, and rows with a null ``conv_id`` are
    ignored. Long texts are not truncated, and a task holds the turn ids of whole conversations but not their texts.
    Other columns are not read. With no conversations the trie is empty and has no root.
    """
    spark = turns.sparkSession
    conv_id = col("conv_id").cast("bigint")
    hashed_turns = turns.select(
        conv_id,
        "turn",
        turn_digest().alias("digest"),
        length(text_of()).alias("length"),
    )
    hashed_turns = stage(hashed_turns.filter("conv_id IS NOT NULL"), "turns")
    dictionary = (
        hashed_turns.select("digest")
        .distinct()
        .withColumn("turn_id", monotonically_increasing_id())
    )
    dictionary = stage(dictionary, "dictionary")

    def build_shard_trees() -> DataFrame:
        encoded = even_join(
            hashed_turns, dictionary, ["digest"], "inner", spread_by=["conv_id", "turn"]
        )
        steps = encoded.select(
            "conv_id", struct("turn", "digest", "turn_id", "length").alias("step")
        )
        if conversations is not None:
            steps = steps.unionByName(
                conversations.select(conv_id).dropna(), allowMissingColumns=True
            )
        paths = steps.groupBy("conv_id").agg(
            sort_array(collect_list("step")).alias("steps")
        )
        ranges = _range_partition_paths(
            paths.selectExpr(
                "conv_id", "steps.turn_id AS turn_ids", "steps.length AS lengths"
            )
        )
        return map_batches(
            ranges, partial(_build_shard_nodes, shard_turns=shard_turns), NODE_SCHEMA
        )

    return PrefixTrie(
        *_merge_shards(stage_result(spark, "trees", build_shard_trees)), dictionary
    )


def turn_digest() -> Column:
    """Return the SHA-256 digest of a row's ``role`` and ``text``."""
    role = text_of("role")
    return unhex(sha2(concat_ws(":", length(role), role, text_of()), 256))


def _range_partition_paths(paths: DataFrame) -> DataFrame:
    """Range-partition and sort paths, prepending each range's last path to the next range with a null ``conv_id``."""
    sliced = slice_by_range(stage(paths, "paths"), [], ["turn_ids", "conv_id"])
    last_paths = sliced.rows.groupBy(SLICE).agg(F.max("turn_ids").alias("turn_ids"))
    # The unpartitioned window only processes one row per range.
    previous_paths = last_paths.withColumn(
        SLICE, expr(f"lead({SLICE}) OVER (ORDER BY {SLICE})")
    ).filter(f"{SLICE} IS NOT NULL")
    ranges = sliced.rows.unionByName(
        previous_paths, allowMissingColumns=True
    ).repartitionById(sliced.count, SLICE)
    return ranges.sortWithinPartitions(SLICE, "turn_ids", "conv_id").select(
        *paths.columns
    )


def _build_shard_nodes(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[Columns]:
    for previous_turn_ids, paths in _split_into_shards(_rows(batches), shard_turns):
        yield from _to_column_batches(TernaryTree(paths).summarize(previous_turn_ids))


def _split_into_shards(
    rows: Iterator[tuple], shard_turns: int
) -> Iterator[tuple[list[int] | None, list[Path]]]:
    """Split sorted conversations into shards of distinct paths, yielding each with the preceding path's turn ids."""
    previous_turn_ids, paths, turn_count = None, [], 0
    for conv_id, turn_ids, lengths in rows:
        if paths and (conv_id is None or turn_count >= shard_turns):
            yield previous_turn_ids, paths
            previous_turn_ids = paths[-1].turn_ids
            paths = []
            turn_count = 0
        if conv_id is None:
            previous_turn_ids = turn_ids
            continue
        if not paths or paths[-1].turn_ids != turn_ids:
            paths.append(Path(turn_ids, lengths, []))
        paths[-1].conv_ids.append(conv_id)
        turn_count += len(turn_ids) or 1
    if paths:
        yield previous_turn_ids, paths


def _merge_shards(shard_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the staged per-shard nodes into the ``nodes`` and ``ends`` tables of the full trie."""
    boundary_groups = shard_nodes.filter("key IS NOT NULL").groupBy(
        "key", "parent_key", "depth", "turn_id"
    )
    metric_sums = (F.sum(name).alias(name) for name in _NODE_METRICS)
    boundary_nodes = stage(
        boundary_groups.agg(F.min("conv_id").alias("conv_id"), *metric_sums), "boundary"
    )

    def resolve_boundary_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        """Set ``id_col`` to the smallest member id of the merged boundary node that ``key_col`` references, if any."""
        id_lookup = boundary_nodes.selectExpr(
            f"key AS {key_col}", f"conv_id AS {id_col}"
        )
        boundary_refs = (
            df.filter(isnotnull(key_col))
            .withColumn("spread", col("conv_id"))
            .drop(id_col)
        )
        resolved = even_join(
            boundary_refs, id_lookup, [key_col], spread_by=["spread"]
        ).drop("spread")
        return df.filter(isnull(key_col)).unionByName(resolved)

    nodes = (
        shard_nodes.filter("key IS NULL")
        .drop("ends")
        .unionByName(boundary_nodes, allowMissingColumns=True)
    )
    nodes = resolve_boundary_ids(nodes, "parent_key", "parent_conv_id")
    ends = resolve_boundary_ids(
        shard_nodes.filter("size(ends) > 0").select("key", "conv_id", "depth", "ends"),
        "key",
        "conv_id",
    )
    return (
        nodes.select("conv_id", "depth", "parent_conv_id", "turn_id", *_NODE_METRICS),
        ends.selectExpr("explode(ends) AS member", "conv_id", "depth"),
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def hash_member_ids(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256()
        for i, (*_, member) in enumerate(rows):
            hasher.update(b",%d" % member if i else b"%d" % member)
        return hasher.hexdigest()

    return _to_column_batches(
        (*node_key, hash_member_ids(rows))
        for node_key, rows in groupby(_rows(batches), lambda row: row[:2])
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch))
