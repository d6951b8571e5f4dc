"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots and isolated nodes are omitted.

    ``links`` holds node ids in ``source`` and ``target``. Each step is an aggregation and a salted join, so no
    adjacency list is collected in a single task. The number of steps is logarithmic in the component size.
    """
    edges = _orient_edges(links.select("source", "target"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Orient node pairs as edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    endpoints = pairs.toDF("a", "b").filter("a <> b")
    return materialize(
        endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = skew_safe_left_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high"
    )
    return _orient_edges(edges_with_min.select("high", coalesce("least", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = skew_safe_left_join(
        edges, _min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    return _orient_edges(
        edges_with_min.selectExpr("if(low = least, high, low)", "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
