"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes converges in
O(log n) iterations. Each step is an aggregation and a join, so adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from ridelake.operators.keyed import null_safe_join
from ridelake.sources.workspace import checkpoint


def with_component(
    nodes: DataFrame,
    input_edges: DataFrame,
    node_col: str,
    output_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the minimum node ID in the connected component of ``node_col``, itself included.

    ``input_edges`` has the ``scope`` columns plus ``a`` and ``b``. Nodes in different scopes are treated as distinct.
    """
    edges = input_edges.select(
        *scope, greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = checkpoint(edges.filter("high > low").distinct())
    while not _is_star_forest(edges, scope):
        edges = checkpoint(_small_star(_large_star(edges, scope), scope))
    components = edges.withColumnsRenamed({"high": node_col, "low": output_col})
    return null_safe_join(nodes, components, [*scope, node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, scope).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, [*scope, "low"], "left")
    return joined.select(
        *scope, "high", coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = null_safe_join(edges, _min_neighbours(edges, scope), [*scope, "high"])
    return joined.selectExpr(
        *scope, "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *scope, posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
