"""Compile saved decision trees to column expressions, so scoring needs no join, shuffle or Python UDF."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardwatch.functions.literals import create_literal_df, sql_string
from wardwatch.models.features import CALENDAR_FEATURES, CATEGORICAL_FEATURES
from wardwatch.schemas import MODEL_NODES

# Nodes are inlined in the query plan, so their count is capped. A tree of depth 10 has at most 2,047.
MAX_TREE_NODES = 100_000
# Number of model versions loaded and scored in one pass.
VERSIONS_PER_GROUP = 16

_MOMENT = "moment"


class Node(NamedTuple):
    """A row of ``model_nodes``. The root is node 1; node n has children 2n (left) and 2n + 1 (right)."""

    node_no: int
    feature: str | None
    threshold: float | None
    left_values: Sequence[str] | None
    prediction: int
    anomaly_share: float

    def goes_left(self, time_col: str) -> str | None:
        """Return the SQL predicate for taking the left branch, or None if every row goes right."""
        literals = [
            sql_string(value) for value in self.left_values or () if value is not None
        ]
        if self.feature in CATEGORICAL_FEATURES and literals:
            return f"{self.feature} IN ({', '.join(literals)})"
        if self.feature in CALENDAR_FEATURES and self.threshold is not None:
            return f"{self.feature}({time_col}) <= double('{self.threshold!r}')"
        return None


@dataclass(frozen=True)
class Tree:
    """One version of the model. A row goes left if the split predicate is true, and right if it is false or null.

    Traversal stops at the last existing node on the path. Rows need the four categorical columns and a timestamp.
    """

    version: int
    nodes: Mapping[int, Node]

    def flag(self, time_col: str) -> Column:
        """Return each row's prediction (0 or 1), deriving the calendar features from ``time_col``."""
        return self._walk(time_col, lambda node: str(node.prediction))

    def last_node(self, time_col: str) -> Column:
        """Return the number of each row's terminal node."""
        return self._walk(time_col, lambda node: f"{node.node_no}L")

    def moves_to(self, node_no: int) -> list[str] | None:
        """Return the decision path from the root to a node, as steps like ``severity:R``, or None if unreachable."""
        path = []
        while node_no > 1:
            node_no, side = divmod(node_no, 2)
            if node_no not in self.nodes:
                return None
            path.append(f"{self.nodes[node_no].feature or ''}:{'LR'[side]}")
        return path[::-1]

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Convert the tree to a DataFrame with the ``model_nodes`` schema."""
        return create_literal_df(
            spark,
            ((self.version, *node) for node in self.nodes.values()),
            MODEL_NODES.ddl,
        )

    def _walk(self, time_col: str, leaf_to_sql: Callable[[Node], str]) -> Column:
        def compile_subtree(node_no: int) -> str:
            if node_no not in self.nodes:
                return leaf_to_sql(self.nodes[node_no // 2])
            predicate = self.nodes[node_no].goes_left(_MOMENT)
            left = compile_subtree(2 * node_no)
            right = compile_subtree(2 * node_no + 1)
            return (
                f"if({predicate}, {left}, {right})"
                if predicate and left != right
                else right
            )

        # The SQL lambda keeps the predicates out of the generated code, where they would form one method too large
        # for the JVM to compile.
        return expr(
            f"transform(array({time_col}), {_MOMENT} -> {compile_subtree(1)})[0]"
        )


def iter_tree_batches(model_nodes: DataFrame, overlap: int = 0) -> Iterator[list[Tree]]:
    """Yield all saved versions in batches, oldest first. Consecutive batches share ``overlap`` versions."""
    node_counts = _count_nodes_by_version(model_nodes)
    versions = sorted(node_counts)
    for start in range(
        0, max(len(versions) - overlap, 1), VERSIONS_PER_GROUP - overlap
    ):
        yield _load(
            model_nodes,
            {
                version: node_counts[version]
                for version in versions[start : start + VERSIONS_PER_GROUP]
            },
        )


def load_latest_tree(model_nodes: DataFrame) -> Tree:
    """Load only the deployed model, which is the highest version."""
    return _load(
        model_nodes, dict([max(_count_nodes_by_version(model_nodes).items())])
    )[0]


def _count_nodes_by_version(model_nodes: DataFrame) -> dict[int, int]:
    node_counts = dict(model_nodes.groupBy("model_version").count().collect())
    if not node_counts:
        raise ValueError("model_nodes holds no model")
    return node_counts


def _load(model_nodes: DataFrame, node_counts: Mapping[int, int]) -> list[Tree]:
    if max(node_counts.values()) > MAX_TREE_NODES:
        raise ValueError(f"a tree has more than {MAX_TREE_NODES} nodes")
    selected_nodes = model_nodes.filter(
        col("model_version").isin(list(node_counts))
    ).select("model_version", *Node._fields)
    nodes_by_version = defaultdict(dict)
    for version, *values in selected_nodes.collect():
        node = Node(*values)
        nodes_by_version[version][node.node_no] = node
    return [
        Tree(version, nodes_by_version[version]) for version in sorted(nodes_by_version)
    ]
