"""Exact Jaccard similarity join of documents on their word shingles, implemented as a metric-space join.

Documents with the same shingle set form one node, and the initial *regions* are the families from ``set_families``.
Pivots partition a region into Voronoi cells, members within a window around a cell boundary are replicated, and the
cells become the next level's regions; see ``pivots``. Regions too large for one task are partitioned together, level
by level, while smaller ones recurse within their task. Every link comes from a distance to a pivot, computed on the
full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, xxhash64

from scrubline.llm.columns import select_keyed_texts
from scrubline.llm.distinct_sets import (
    DistinctShingleSets,
    to_fraction,
    find_components,
    pack_shingles,
    prune_isolated_members,
)
from scrubline.llm.pivots import (
    LINK_SCHEMA,
    MAX_SPLIT_COST_RATIO,
    find_region_links,
    partition_block,
)
from scrubline.llm.set_families import families, compute_part_sketch
from scrubline.operators.frames import union_all
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage, stage_result

# Target number of shingles per block of a region. Each set counts as at least MIN_WEIGHT shingles.
BLOCK_WEIGHT = 1 << 19
MIN_WEIGHT = 256

# Approximate number of pivots sampled from a multi-block region.
PIVOTS = 64

_MEMBER = ("region", "node", "component", "size", "shingles")
_PARTITIONED = "region bigint, node bigint, size bigint, shingles binary, component bigint, cells array<bigint>"


def find_similar_groups(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents into the connected components of their similarity graph, with no false negatives.

    Documents already known to be connected are not compared again, so a large group of duplicates generates no pairs.

    Args:
        shingle: number of words per shingle. Words are split on ASCII whitespace, and A to Z are lowercased.
        similarity: minimum Jaccard similarity (inclusive) for two shingle sets to be linked.

    Returns:
        One row per input row, with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in its
        group) and ``leads``, which is true for the group's first row by id then text hash, and its exact duplicates.

        A text with fewer than ``shingle`` words is a single shingle. A text that is null or has no words has no
        shingles and forms its own group. Long texts are not truncated. Rows are grouped by text even if their id is
        duplicated or null; null ids sort last. Other columns are not read, and empty input returns no rows.
    """
    metric_join = MetricJoin(to_fraction(similarity), every_link=False)

    def compute_groups() -> DataFrame:
        shingle_sets, links = metric_join.of_documents(docs, shingle)
        return shingle_sets.groups(find_components(links.select("left", "right")))

    return stage_result(docs.sparkSession, "groups", compute_groups)


def find_similar_pairs(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each link behind :func:`find_similar_groups` once: ``doc_id``, an earlier ``other_id`` and ``similarity``.

    The first document with a given shingle set is its representative. Later ones are paired only with it, at
    similarity 1, and all other pairs are between representatives. Edge cases are handled as in
    :func:`find_similar_groups`; exact duplicate rows add no pairs.
    """
    metric_join = MetricJoin(to_fraction(similarity), every_link=True)

    def compute_pairs() -> DataFrame:
        shingle_sets, links = metric_join.of_documents(docs, shingle)
        doc_links = links
        for side, other_side in (("left", "right"), ("right", "left")):
            representatives = shingle_sets.nodes.selectExpr(
                f"node AS {side}", f"first AS {side}_first"
            )
            doc_links = even_join(
                doc_links,
                representatives,
                [side],
                "inner",
                spread_by=[other_side],
                census=links,
            )
        representative_pairs = doc_links.selectExpr(
            "greatest(left_first, right_first)",
            "least(left_first, right_first)",
            "similarity",
        )
        rows_with_nodes = even_join(
            shingle_sets.rows,
            shingle_sets.nodes.drop("sketch"),
            ["fingerprint"],
            "inner",
            spread_by=["doc_id"],
        )
        duplicate_pairs = (
            rows_with_nodes.filter("own <> first")
            .selectExpr("own", "first", "1D AS similarity")
            .distinct()
        )
        return duplicate_pairs.union(representative_pairs).selectExpr(
            "own.doc_id", "first.doc_id AS other_id", "similarity"
        )

    return stage_result(docs.sparkSession, "pairs", compute_pairs)


@dataclass(frozen=True)
class MetricJoin:
    """Similarity join that links shingle sets at or above the ``similarity`` threshold.

    With ``every_link`` it finds all links; otherwise, just enough to produce the same connected components.
    """

    similarity: Fraction
    every_link: bool

    def of_documents(
        self, docs: DataFrame, shingle: int
    ) -> tuple[DistinctShingleSets, DataFrame]:
        """Return the distinct sets of ``docs`` and their links. Only sets in a family are staged or shuffled."""
        shingle_sets = DistinctShingleSets.of(
            select_keyed_texts(docs),
            compute_part_sketch(col("text"), shingle, self.similarity),
        )
        candidates = shingle_sets.nodes.select("node", "first", "sketch.size").join(
            families(shingle_sets.nodes, self.similarity), "node"
        )
        shingles = pack_shingles(col("text"), shingle)
        initial_columns = {
            "region": col("family"),
            "component": col("node"),
            "shingles": shingles,
        }
        members = (
            shingle_sets.with_texts(stage(candidates, "families"))
            .withColumns(initial_columns)
            .select(*_MEMBER)
        )
        return shingle_sets, self.links(stage(members, "members"))

    def links(self, members: DataFrame) -> DataFrame:
        """Find the links within each region and stage them as ``left``, ``right`` and ``similarity``.

        ``members`` must be staged and have ``region``, ``node``, ``component``, ``size`` and packed ``shingles``.
        """
        link_dfs, small_dfs, unsplit_dfs = [], [], []
        for level in count():
            large_regions = stage(
                _compute_region_stats(members, "region").filter(
                    col("weight") > BLOCK_WEIGHT
                ),
                "regions",
            )
            if large_regions.isEmpty():
                small_dfs.append(members)
                break
            small_dfs.append(
                even_join(
                    members, large_regions, ["region"], "left_anti", spread_by=["node"]
                )
            )
            partitioned = stage(
                self._partitioned(
                    members, large_regions.filter("outsiders > 0"), level
                ),
                "cells",
            )
            link_dfs.append(
                partitioned.filter("node IS NULL").select("left", "right", "similarity")
            )
            members, unsplit_members = _next_regions(
                partitioned.filter("node IS NOT NULL"), large_regions
            )
            unsplit_dfs.append(unsplit_members)
        if unsplit_dfs and not union_all(unsplit_dfs).isEmpty():
            small_dfs.append(_tiles(self._hopeful(union_all(unsplit_dfs))))

        similarity = self.similarity
        every_link = self.every_link
        regions = union_all(small_dfs).groupBy("region")
        link_dfs.append(
            regions.applyInArrow(
                lambda table: find_region_links(table, similarity, every_link),
                LINK_SCHEMA,
            )
        )
        return stage(union_all(link_dfs).distinct(), "links")

    def _partitioned(
        self, members: DataFrame, regions: DataFrame, level: int
    ) -> DataFrame:
        """Partition large regions around hash-sampled pivots, which are replicated to every block of their region."""
        flagged_members = even_join(
            members, regions, ["region"], "inner", spread_by=["node"]
        ).selectExpr(
            *_MEMBER,
            f"pmod(xxhash64(node, {level}), members) < {PIVOTS} AS pivot",
            f"ceil(weight / {BLOCK_WEIGHT}) AS blocks",
        )
        block_expr = "explode(IF(pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))) AS block"
        similarity = self.similarity
        every_link = self.every_link
        return (
            flagged_members.selectExpr(*_MEMBER, "pivot", block_expr)
            .groupBy("region", "block")
            .applyInArrow(
                lambda table: partition_block(table, similarity, every_link),
                f"{_PARTITIONED}, {LINK_SCHEMA}",
            )
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members with too many unique shingles to meet the threshold from regions that pivots cannot split."""
        shingle_sets = stage(
            members.select("node", "size", "shingles").dropDuplicates(["node"]), "sets"
        )
        region_members = stage(
            _with_region_stats(members).select("region", "node", "component", "main"),
            "crowd",
        )
        candidates = prune_isolated_members(
            region_members, "region", shingle_sets, self.similarity
        )
        return stage(candidates.join(shingle_sets, "node").select(*_MEMBER), "members")


def _compute_region_stats(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each region's ``members`` count, ``weight``, largest component ``main``, and both totals excluding it."""
    weight = F.sum(greatest("size", lit(MIN_WEIGHT))).alias("weight")
    component_stats = members.groupBy(*keys, "component").agg(
        F.count("*").alias("members"), weight
    )
    totals = component_stats.groupBy(*keys).agg(
        F.sum("members").alias("members"),
        F.sum("weight").alias("weight"),
        F.max(struct("members", "weight", "component")).alias("largest"),
    )
    return totals.selectExpr(
        "* EXCEPT (largest)",
        "largest.component AS main",
        "members - largest.members AS outsiders",
        "weight - largest.weight AS outside_weight",
    )


def _with_region_stats(members: DataFrame) -> DataFrame:
    """Return the members of multi-component regions, joined with their :func:`_compute_region_stats` columns."""
    regions = stage(
        _compute_region_stats(members, "region").filter("outsiders > 0"), "regions"
    )
    return even_join(members, regions, ["region"], "inner", spread_by=["node"])


def _next_regions(
    partitioned: DataFrame, regions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the next level's regions, and those of the ``regions`` that are too costly to split."""
    cell_members = partitioned.selectExpr(
        "* EXCEPT (region)", "region AS parent", "explode(cells) AS cell"
    )
    cell_members = cell_members.withColumn("region", xxhash64("parent", "cell"))
    cell_stats = _compute_region_stats(cell_members, "parent", "region")
    split_costs = cell_stats.groupBy("parent").agg(
        expr("sum(double(members) * outsiders) AS work")
    )
    parent_costs = split_costs.join(
        regions.withColumnRenamed("region", "parent"), "parent"
    )
    rejected_splits = stage(
        parent_costs.filter(
            f"work > {MAX_SPLIT_COST_RATIO}D * members * outsiders"
        ).select("parent"),
        "regions",
    )
    split_members = even_join(
        cell_members, rejected_splits, ["parent"], "left_anti", spread_by=["node"]
    )
    unsplit_members = even_join(
        partitioned,
        rejected_splits.toDF("region"),
        ["region"],
        "left_semi",
        spread_by=["node"],
    )
    return stage(split_members.select(*_MEMBER), "members"), unsplit_members.select(
        *_MEMBER
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Build two-block regions that together cover every pair of ``members`` not yet known to be connected."""
    outsider_blocks = f"ceil(outside_weight / {BLOCK_WEIGHT})"
    main_blocks = f"ceil((weight - outside_weight) / {BLOCK_WEIGHT})"
    block_assignments = _with_region_stats(members).selectExpr(
        *_MEMBER,
        f"IF(component = main, {outsider_blocks} + pmod(xxhash64(node), {main_blocks}), pmod(xxhash64(node), {outsider_blocks})) AS block",
        f"explode(sequence(0, {outsider_blocks} + IF(component = main, 0, {main_blocks}) - 1)) AS partner",
    )
    tile_id = xxhash64(
        "region", least("block", "partner"), greatest("block", "partner")
    )
    return (
        block_assignments.filter("block <> partner")
        .withColumn("region", tile_id)
        .select(*_MEMBER)
    )
