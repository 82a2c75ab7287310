"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The number of iterations grows logarithmically with the longest path. Between iterations, each batch of edges is
also contracted locally, which resolves short paths immediately and reduces the edge count of high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scrubline.operators.joins import even_join
from scrubline.operators.kernels import to_stars
from scrubline.sources.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column DataFrame ``edges`` to its ``component``, the smallest connected node.

    The smallest node of each component is omitted from the result.
    """
    parent_edges = _contract_edges(edges.toDF("node", "parent").where("node <> parent"))
    while not _is_star_forest(parent_edges):
        parent_edges = _contract_edges(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch and stage the result. Components are preserved, and every edge points to a smaller node."""
    return stage(
        edges.mapInPandas(lambda batches: map(to_stars, batches), edges.schema),
        "components",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparents = even_join(edges, min_parents, ["parent"], spread_by=["node"])
    return with_grandparents.selectExpr("node", "ifnull(grandparent, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach its other parents to that parent.

    Contraction leaves each node at most one parent per batch, so window partitions are small even for high-degree nodes.
    """
    parents = (
        edges.repartition("node")
        .distinct()
        .selectExpr("*", "min(parent) OVER (PARTITION BY node) AS smallest")
    )
    return parents.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, meaning it has one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
