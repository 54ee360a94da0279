"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
path lengths, the number of edges never grows, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = lookup(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for an edge list with two id columns.

    Each component is labelled with its smallest id, which has no row of its own.
    """
    src, dst = edge_list.columns
    directed = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges = materialize(directed.filter("node != parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
