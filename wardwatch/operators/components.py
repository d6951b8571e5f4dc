"""Connected components of a graph whose links join nodes in the same or consecutive time steps.

Steps are grouped into periods, and one task runs union-find on each period. Components that cross a
period boundary form a much smaller graph of the same kind, with periods as its steps. The number of
iterations is therefore logarithmic in the time span rather than growing with path length, and no task
processes the nodes of more than ``STEPS_PER_PERIOD + 1`` steps.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_PERIOD = 16


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node ID in its component.

    ``links`` has the node IDs ``source`` and ``target``, and the non-negative ``step`` of the earlier
    of the two. Nodes in earlier steps must have lower IDs. Self-loops are allowed.
    """
    period_roots = _merge_periods(links)
    roots = period_roots.selectExpr("node", "source AS root")
    while not (
        boundary_links := period_roots.filter("source <> target").select(
            "step", "source", "target"
        )
    ).isEmpty():
        period_roots = _merge_periods(boundary_links)
        root_updates = period_roots.selectExpr("node AS root", "source AS new_root")
        roots = roots.join(root_updates, "root", "left").selectExpr(
            "node", "coalesce(new_root, root) AS root"
        )
    return roots


def _merge_periods(links: DataFrame) -> DataFrame:
    """Return each node with its root in its earlier period (``source``) and its later period (``target``)."""
    links_by_period = links.selectExpr(
        f"step DIV {STEPS_PER_PERIOD} AS step", "source", "target"
    ).groupBy("step")
    local_roots = links_by_period.applyInArrow(
        _local_roots, "step bigint, node bigint, root bigint"
    )
    aggregates = [
        F.min("step").alias("step"),
        F.min("root").alias("source"),
        F.max("root").alias("target"),
    ]
    return materialize(local_roots.groupBy("node").agg(*aggregates))


def _local_roots(links: pa.Table) -> pa.Table:
    """Run union-find over the links of one period."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for source, target in zip(links["source"].to_pylist(), links["target"].to_pylist()):
        min_root, max_root = sorted((find(source), find(target)))
        parents[max_root] = min_root
    nodes = list(parents)
    steps = pa.repeat(links["step"][0], len(nodes))
    return pa.table(
        {"step": steps, "node": nodes, "root": [find(node) for node in nodes]}
    )
