"""Group shingle sets into *families*, guaranteeing that no similar pair spans two families.

Unrelated texts are roughly equidistant, so pivot-based pruning cannot separate them. This module uses the pigeonhole
principle instead (Deng et al., VLDB 2015): if shingles are hash-partitioned into more parts than two similar sets have
differences, at least one part is identical in both. Extra parts let each set skip its most frequent ones, such as
those filled by a shared passage. A family is a connected component of sets linked by identical parts. No pairwise
comparisons are made here, and most sets belong to no family.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scrubline.llm.arrays import (
    to_list_array,
    find_equal_runs,
    expand_ranges,
    splitmix64,
)
from scrubline.llm.distinct_sets import find_components
from scrubline.llm.signatures import compute_fingerprints, compute_shingle_sets
from scrubline.llm.tasks import Columns, map_batches, apply_text_udf
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

# Sets whose sizes are within this ratio can be split into the same number of parts.
SIZE_CLASS_RATIO = 1.41

# Number of parts per allowed shingle difference, for the largest sets in a size class.
PARTS_PER_DIFFERENCE = 1.25

_SKETCH_SCHEMA = (
    "size bigint, fingerprint binary, keys array<bigint>, larger_keys array<bigint>"
)


def compute_part_sketch(text: Column, shingle: int, similarity: Fraction) -> Column:
    """Compute the ``size``, ``fingerprint`` and per-part hashes of a text's shingle set.

    ``keys`` holds the part hashes for the set's own size class. ``larger_keys`` holds those for the next size class,
    if that class could contain a similar set.
    """
    numerator, denominator = similarity.as_integer_ratio()
    class_ratio = max(SIZE_CLASS_RATIO, 1.01 * denominator / numerator)

    def sketch_batch(texts: pa.Array) -> Columns:
        shingles, sizes = compute_shingle_sets(texts, shingle)
        own_classes, max_classes = np.floor(
            np.log(np.maximum([sizes, sizes * denominator // numerator], 1))
            / np.log(class_ratio)
        )
        keys = []
        for size_classes, mask in (
            (own_classes, sizes > 0),
            (max_classes, max_classes > own_classes),
        ):
            part_counts = (
                np.ceil(
                    PARTS_PER_DIFFERENCE
                    * class_ratio ** (size_classes + 1)
                    * (denominator - numerator)
                    / numerator
                )
                + 2
            )
            keys.append(
                _hash_parts(
                    shingles[np.repeat(mask, sizes)],
                    sizes * mask,
                    part_counts * mask,
                    size_classes,
                )
            )
        return sizes, compute_fingerprints(shingles, sizes), *keys

    return apply_text_udf(sketch_batch, _SKETCH_SCHEMA, text)


def families(nodes_df: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``node`` and ``family`` for nodes that may have a match, based on their :func:`compute_part_sketch`."""
    numerator, denominator = similarity.as_integer_ratio()
    class_keys_expr = (
        "posexplode(array(sketch.keys, sketch.larger_keys)) AS (class, keys)"
    )
    spare_parts_expr = f"int(size(keys) - 1 - size * {denominator - numerator} DIV {numerator}) AS spare"
    keys_df = nodes_df.selectExpr("node", "sketch.size", class_keys_expr).selectExpr(
        "node", "class", spare_parts_expr, "explode(keys) AS key"
    )

    # Spread hot keys across range partitions to avoid skew. Nearly all keys belong to one node and are dropped locally.
    sorted_df = keys_df.repartitionByRange("key", "node").sortWithinPartitions("key")
    candidates_df = stage(
        map_batches(
            sorted_df,
            _filter_duplicate_key_candidates,
            "node bigint, class int, spare int, key bigint",
        ),
        "parts",
    )
    key_stats_df = candidates_df.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_keys_df = even_join(
        candidates_df,
        key_stats_df.filter("holders > 1"),
        ["key"],
        "inner",
        spread_by=["node"],
    )
    frequency_rank_expr = "row_number() OVER (PARTITION BY node, class ORDER BY holders DESC, key) AS commonness"
    edges_df = (
        shared_keys_df.repartition("node")
        .selectExpr("*", frequency_rank_expr)
        .filter("commonness > spare AND node <> first")
    )

    members_df = find_components(
        stage(edges_df.select("node", "first").distinct(), "kin")
    ).toDF("node", "family")
    return members_df.union(
        members_df.selectExpr("family AS node", "family").distinct()
    )


def _hash_parts(
    shingles: np.ndarray,
    sizes: np.ndarray,
    part_counts: np.ndarray,
    size_classes: np.ndarray,
) -> pa.Array:
    """Return one hash per part of each set, combining the size class, the part index and the part's shingles."""
    part_counts = part_counts.astype(np.int64)
    hashes = splitmix64(
        expand_ranges(size_classes.astype(np.int64) << 32, part_counts).view(np.uint64)
    )
    part_indices = (
        (shingles >> 32) * np.repeat(part_counts, sizes).view(np.uint64) >> 32
    ).view(np.int64)
    np.add.at(
        hashes,
        np.repeat(np.cumsum(part_counts) - part_counts, sizes) + part_indices,
        shingles,
    )
    return to_list_array(hashes.view(np.int64), part_counts)


def _filter_duplicate_key_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Keep the rows of key-sorted batches whose key may be duplicated.

    The first and last keys of a batch are always kept, since they may also occur in an adjacent batch or partition.
    """
    for batch in batches:
        _, run_lengths = find_equal_runs(batch["key"].to_numpy())
        keep_mask = run_lengths > 1
        keep_mask[[0, -1]] = True
        yield batch.filter(np.repeat(keep_mask, run_lengths)).columns
