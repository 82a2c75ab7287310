"""Bucketing and candidate pair generation for a multi-index Hamming search over signatures.

Signatures that share a key form a *bucket*. Buckets can be heavily skewed, with one holding a third of the corpus, so
no step collects a bucket in a single task or materializes all its pairs. The first pass uses one key per chunk and
compares each member only with a central member, which links a group of near duplicates at linear cost. The second
pass sorts all keys together with the connected components found so far. Single-component buckets are dropped, and in
the rest only members of different components are compared, one tile at a time.

A *members* DataFrame has the columns ``bucket``, ``slot`` and ``node``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from scrubline.llm.arrays import (
    to_list_array,
    find_equal_runs,
    sum_segments,
    splitmix64,
)
from scrubline.llm.distinct_sets import with_component
from scrubline.llm.signatures import SLOT_MASK, SignatureLayout
from scrubline.llm.tasks import Columns, map_batches
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

ProximityPredicate = Callable[[Column, Column], Column]

TILE = 256

_OPEN = ("bucket", "slot", "node", "component", "size", "main", "outsiders")
_SIGNATURES_PER_BATCH = 1000


def build_star_buckets(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Bucket each ``node`` by the first key of each chunk of its ``signature`` and return the staged members.

    Each row includes the node's ``centrality`` (the total size of its buckets). One row per node is marked ``primary``.
    """
    parts = _build_bucket_parts(
        signatures.withColumn("component", col("node")), layout, every=len(layout.masks)
    )
    by_bucket = (
        parts.withColumnRenamed("component", "node")
        .repartition("node")
        .groupBy("node", "bucket")
    )
    members = by_bucket.agg(F.min("slot").alias("slot"), F.sum("size").alias("met"))
    centrality = "sum(met) OVER (PARTITION BY node) AS centrality"
    is_primary = "bucket = min(bucket) OVER (PARTITION BY node) AS primary"
    return stage(
        members.selectExpr("* EXCEPT (met)", centrality, is_primary), "members"
    )


def star_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's most central member, returning distinct ``left`` and ``right`` node pairs."""
    centres = members.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("centre")
    )
    pairs = even_join(members, centres, ["bucket"], "inner", spread_by=["node"]).filter(
        "node <> centre"
    )
    return pairs.selectExpr(
        "least(node, centre) AS left", "greatest(node, centre) AS right"
    ).distinct()


def contested_members(
    signatures: DataFrame, components: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return the members of multi-component buckets across all keys, in the format of :func:`find_unresolved_members`.

    A bucket is only exploded into member rows once it is known to span several components.

    A large group of near duplicates, plus the documents just outside its threshold, produces an almost identical
    bucket for every key. Where it saves comparisons, all buckets with the same ``main`` are merged into one that
    contains that entire component once.
    """
    parts = _find_mixed_bucket_parts(with_component(signatures, components), layout)
    outsiders = parts.filter("component <> main").selectExpr(
        "main", "component", "size", "explode(nodes) AS node"
    )
    outsiders = outsiders.groupBy("main", "component", "node").agg(
        expr("sum(double(size)) AS meetings")
    )
    main_members = components.withColumn("main", col("component"))
    all_members = stage(
        outsiders.unionByName(main_members, allowMissingColumns=True), "unions"
    )
    agg_exprs = (
        "count(*) + 1 AS size",
        "count(meetings) AS outsiders",
        "sum(meetings) AS apart",
    )
    merged_buckets = all_members.groupBy("main").agg(*map(expr, agg_exprs))
    merged_buckets = stage(
        merged_buckets.filter("double(size) * outsiders < apart"), "unions"
    )

    # A component's root node, whose id is the component id, has no row in ``components``.
    roots = merged_buckets.selectExpr("*", "main AS component", "main AS node")
    merged_members = even_join(
        all_members.drop("meetings"),
        merged_buckets,
        ["main"],
        "inner",
        spread_by=["node"],
    ).unionByName(roots)
    merged_members = merged_members.withColumns(
        {"bucket": xxhash64("main"), "slot": lit(0)}
    )
    unmerged_parts = even_join(
        parts, merged_buckets, ["main"], "left_anti", spread_by=["bucket", "nodes"]
    )
    return stage(
        unmerged_parts.withColumn("node", explode("nodes"))
        .select(*_OPEN)
        .union(merged_members.select(*_OPEN)),
        "open",
    )


def find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Filter staged ``members`` to buckets that span more than one of the ``components`` found so far.

    The staged result includes each member's ``component`` and its bucket's ``size``, ``main`` (the largest component)
    and ``outsiders`` (the number of members outside that component).
    """
    labeled_members = with_component(
        members.select("bucket", "slot", "node"), components
    )
    bucket_stats = _summarize_mixed_buckets(
        labeled_members.groupBy("bucket", "component").count()
    )
    return stage(
        even_join(
            labeled_members,
            bucket_stats,
            ["bucket"],
            "inner",
            spread_by=["node"],
            census=members,
        ),
        "open",
    )


def crossing_pairs(
    members: DataFrame, layout: SignatureLayout, is_close: ProximityPredicate
) -> DataFrame:
    """Return ``left`` and ``right`` nodes from different components that share a bucket and satisfy ``is_close``.

    ``members`` has the columns of :func:`find_unresolved_members` plus a ``sketch`` struct. A pair is skipped in every
    bucket after that of its first shared key.
    """
    sketch_a = col("a.sketch")
    sketch_b = col("b.sketch")
    pairs = (
        _generate_tiled_pairs(members, members)
        .filter("b.component = b.main OR a.node < b.node")
        .filter(
            is_close(sketch_a, sketch_b)
            & ~layout.share_earlier_key(
                sketch_a["signature"], sketch_b["signature"], col("a.slot")
            )
        )
    )
    return pairs.selectExpr(
        "least(a.node, b.node) AS left", "greatest(a.node, b.node) AS right"
    ).distinct()


def sample_nearest_pairs(
    members: DataFrame, layout: SignatureLayout, is_close: ProximityPredicate, draw: int
) -> DataFrame:
    """Pair each node outside the main component with its nearest sampled neighbour that satisfies ``is_close``.

    About ``TILE`` members are sampled per bucket, with ``draw`` as the seed. This connects, at linear cost, the nodes
    that are similar to a sizeable fraction of a large group.
    """
    sampled = members.filter(pmod(xxhash64("node", lit(draw)), "size") < TILE)
    sketch_a = col("a.sketch")
    sketch_b = col("b.sketch")
    pairs = _generate_tiled_pairs(
        *(df.withColumn("size", lit(TILE)) for df in (members, sampled))
    ).filter(is_close(sketch_a, sketch_b))
    nearest = min_by(
        "b.node", layout.distance(sketch_a["signature"], sketch_b["signature"])
    )
    return pairs.groupBy(col("a.node").alias("left")).agg(nearest.alias("right"))


def _generate_tiled_pairs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join ``members`` outside the main component (``a``) to same-bucket ``candidates`` of other components (``b``).

    Both sides are hashed into blocks of about ``TILE`` rows, and a task processes one pair of blocks at a time.
    """

    def assign_tiles(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        num_blocks = {
            name: ceil(col(name) / TILE) for name in (count_col, other_count_col)
        }
        return df.select(
            "*",
            pmod(xxhash64("node"), num_blocks[count_col]).alias(f"{count_col}_block"),
            explode(sequence(lit(0), num_blocks[other_count_col] - 1)).alias(
                f"{other_count_col}_block"
            ),
        )

    tiled_outsiders = assign_tiles(
        members.filter("component <> main"), "outsiders", "size"
    ).alias("a")
    tiled_candidates = assign_tiles(candidates, "size", "outsiders").alias("b")
    pairs = tiled_outsiders.join(
        tiled_candidates.hint("merge"), ["bucket", "outsiders_block", "size_block"]
    )
    return pairs.filter("a.component <> b.component")


def _summarize_mixed_buckets(counts: DataFrame) -> DataFrame:
    """Aggregate per-component ``count`` into ``size``, ``main`` and ``outsiders`` for each multi-component bucket."""
    bucket_stats = counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        max_by("component", struct("count", "component")).alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return bucket_stats.filter("outsiders > 0")


def _find_mixed_bucket_parts(
    signatures: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return the staged :func:`_build_bucket_parts` rows of multi-component buckets, with whole-bucket statistics."""
    parts = _build_bucket_parts(signatures, layout, every=1)
    parts = stage(
        parts.groupBy(*parts.drop("slot").columns).agg(F.min("slot").alias("slot")),
        "parts",
    )
    boundary_parts = parts.filter("NOT whole").drop("size", "main", "outsiders")
    bucket_stats = _summarize_mixed_buckets(
        boundary_parts.groupBy("bucket", "component").agg(
            F.sum(size("nodes")).alias("count")
        )
    )
    reconciled_parts = stage(
        even_join(
            boundary_parts, bucket_stats, ["bucket"], "inner", spread_by=["nodes"]
        ),
        "parts",
    )
    return parts.filter("whole").unionByName(reconciled_parts)


def _build_bucket_parts(
    signatures: DataFrame, layout: SignatureLayout, every: int
) -> DataFrame:
    """Collect the ``nodes`` per ``bucket`` and ``component`` into one or a few rows, with ``every`` as the key stride.

    Entries are range-partitioned by key and node, so a hot key is spread across many tasks. Nearly all keys belong to
    a single component and are dropped here. A bucket's ``size``, ``main`` and ``outsiders`` are computed per batch, so
    they are only final if the bucket lies entirely within that batch, as flagged by ``whole``.
    """

    def generate_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _SIGNATURES_PER_BATCH):
                sub_batch = batch.slice(offset, _SIGNATURES_PER_BATCH)
                keys = layout.keys(
                    sub_batch["signature"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(sub_batch), -1)
                )[:, ::every]
                id_columns = (
                    np.repeat(sub_batch[name].to_numpy(), keys.shape[1])
                    for name in ("node", "component")
                )
                yield keys.ravel(), *id_columns

    entries = map_batches(
        signatures, generate_index_entries, "key bigint, node bigint, component bigint"
    )
    sorted_entries = entries.repartitionByRange("key", "node").sortWithinPartitions(
        "key"
    )
    bucket_schema = (
        "bucket bigint, whole boolean, size bigint, main bigint, outsiders bigint"
    )
    return map_batches(
        sorted_entries,
        partial(map, _find_shared_keys),
        f"{bucket_schema}, slot int, component bigint, nodes array<bigint>",
    )


def _find_shared_keys(batch: pa.RecordBatch) -> Columns:
    """Return one row per key and component for the keys of a sorted batch that span several components.

    The first and last keys are always kept, since they may continue in another batch. A bucket that lies entirely
    within the batch is identified by a hash of its members, so the many keys shared by two near duplicates collapse
    into one bucket.
    """
    keys, nodes, components = (column.to_numpy() for column in batch.columns)
    starts, sizes = find_equal_runs(keys)
    keep_mask = np.minimum.reduceat(components, starts) < np.maximum.reduceat(
        components, starts
    )
    keep_mask[[0, -1]] = True
    indices = np.flatnonzero(np.repeat(keep_mask, sizes))
    sizes = sizes[keep_mask]
    indices = indices[np.lexsort((nodes[indices], components[indices], keys[indices]))]
    keys = keys[indices]
    nodes = nodes[indices]
    components = components[indices]

    is_complete = np.ones(len(sizes), bool)
    is_complete[[0, -1]] = False
    bucket_ids = np.where(
        is_complete,
        sum_segments(splitmix64(nodes.view(np.uint64)), sizes).view(np.int64),
        keys[sizes.cumsum() - 1],
    )
    part_starts, counts = find_equal_runs(keys, components)
    keys = keys[part_starts]
    components = components[part_starts]
    _, parts_per_key = find_equal_runs(keys)
    main_indices = np.lexsort((components, counts, keys))[parts_per_key.cumsum() - 1]
    bucket_columns = (
        bucket_ids,
        is_complete,
        sizes,
        components[main_indices],
        sizes - counts[main_indices],
    )
    return (
        *(np.repeat(column, parts_per_key) for column in bucket_columns),
        keys & SLOT_MASK,
        components,
        to_list_array(nodes, counts),
    )
