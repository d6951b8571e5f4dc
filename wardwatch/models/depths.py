"""Evaluate a decision tree at several depths from a single fit.

Trees are grown greedily, level by level, so a shallower tree is a truncation of the deepest one and does not
need to be fitted separately.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from wardwatch.models.fitting import to_pipeline_input
from wardwatch.models.metrics import Confusion
from wardwatch.session import scratch_dir


def confusion_by_depth(
    model: PipelineModel, labelled_df: DataFrame, depths: Sequence[int]
) -> dict[int, Confusion]:
    """Compute the confusion matrix of a fitted tree truncated at each of ``depths``, in one pass over ``labelled_df``.

    Only the tree's nodes and two counts per leaf are collected to the driver.
    """
    spark = labelled_df.sparkSession
    tree = model.stages[-1]
    # Saving the model is the only way to access its nodes through MLlib's public API.
    path = scratch_dir(spark)
    tree.save(path)
    predictions_by_leaf = list(
        _iter_path_predictions(
            {node.id: node for node in spark.read.parquet(f"{path}/data").collect()}
        )
    )

    scored_df = model.transform(
        to_pipeline_input(labelled_df, "event_time"), {tree.leafCol: "leaf"}
    )
    counts_by_depth = {depth: Counter() for depth in depths}
    for leaf, label, row_count in (
        scored_df.groupBy("leaf", "is_anomaly").count().collect()
    ):
        path_predictions = predictions_by_leaf[int(leaf)]
        for depth, counts in counts_by_depth.items():
            counts[
                path_predictions[min(depth, len(path_predictions) - 1)], label
            ] += row_count
    return {
        depth: Confusion.of_cells(counts) for depth, counts in counts_by_depth.items()
    }


def _iter_path_predictions(
    nodes: Mapping[int, Row], node_id: int = 0, ancestor_predictions: tuple = ()
) -> Iterator[tuple]:
    """Yield the predictions along each root-to-leaf path, from left to right to match MLlib's leaf numbering."""
    node = nodes[node_id]
    path_predictions = (*ancestor_predictions, int(node.prediction))
    if node.leftChild < 0:
        yield path_predictions
    else:
        yield from _iter_path_predictions(nodes, node.leftChild, path_predictions)
        yield from _iter_path_predictions(nodes, node.rightChild, path_predictions)
