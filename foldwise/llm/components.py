"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, the smallest reachable node.

    The smallest node of each component is omitted. The number of iterations is logarithmic in the
    component size, the edge count never increases, and every iteration is checkpointed.
    """
    edges = materialize(
        edge_list.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges.withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS tangled")
    )
    return node_status.filter("tangled").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link each node's parents to the smallest one, then move nodes to their smallest grandparent.

    Grandparents are materialized first so that adaptive query execution can split the skewed join
    partitions caused by high-degree nodes.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    relinked_edges = materialize(
        edges.join(min_parents, "node").selectExpr(
            "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
    )
    grandparents = materialize(
        relinked_edges.groupBy("node")
        .agg(F.min("parent"))
        .toDF("parent", "grandparent")
    )
    return (
        relinked_edges.join(grandparents, "parent", "left")
        .selectExpr("node", "coalesce(grandparent, parent) AS parent")
        .distinct()
    )
