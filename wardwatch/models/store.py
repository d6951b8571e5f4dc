"""Save and load fitted pipelines, and convert their trees to the predictor's format."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Row, SparkSession

from wardwatch.models.features import CATEGORICAL_FEATURES, FEATURES
from wardwatch.models.tree import Node, Tree
from wardwatch.sources.commits import CommitSnapshot, Folder


class ModelStore:
    """A folder of saved pipelines, in which the latest is the current model.

    A failed save leaves the previous model in place. A folder that is itself a single saved pipeline can also be
    loaded, provided its features match the names and order of ``PIPELINE_COLUMN_NAMES``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def save(self, model: PipelineModel) -> None:
        CommitSnapshot(self._folder).add(model.save, replaces=True)

    def load(self) -> PipelineModel:
        return PipelineModel.load(self._current_path())

    def load_tree(self, version: int) -> Tree:
        """Load the current model, which must be a decision tree, as a ``Tree`` for the predictor."""
        path = self._current_path()
        stages = PipelineModel.load(path).stages
        if not isinstance(stages[-1], DecisionTreeClassificationModel):
            raise ValueError(
                f"the predictor scores single trees, but {path} holds a {type(stages[-1]).__name__}"
            )
        indexers = [stage for stage in stages if isinstance(stage, StringIndexerModel)]
        vocabularies = [
            labels for indexer in indexers for labels in indexer.labelsArray
        ]
        saved_nodes = self._spark.read.parquet(
            f"{path}/stages/*_{stages[-1].uid}/data"
        ).collect()
        nodes = _convert_subtree(
            {row.id: row for row in saved_nodes}, vocabularies, saved_id=0, node_no=1
        )
        return Tree(version, {node.node_no: node for node in nodes})

    def _current_path(self) -> str:
        commits = CommitSnapshot(self._folder).all
        return commits[-1].path if commits else self._folder.path


def _convert_subtree(
    saved_nodes: Mapping[int, Row],
    vocabularies: Sequence[Sequence[str]],
    saved_id: int,
    node_no: int,
) -> Iterator[Node]:
    """Yield the nodes of a saved MLlib subtree, renumbered and with category indices replaced by their values."""
    row = saved_nodes[saved_id]
    node = Node(
        node_no,
        None,
        None,
        None,
        int(row.prediction),
        row.impurityStats[1] / sum(row.impurityStats),
    )
    if row.leftChild < 0:
        yield node
        return
    feature_index = row.split.featureIndex
    split_values = row.split.leftCategoriesOrThreshold
    children = [row.leftChild, row.rightChild]
    if FEATURES[feature_index] in CATEGORICAL_FEATURES:
        # The predictor routes unknown values right, so invert any split that routes their bin left.
        invert_split = len(vocabularies[feature_index]) in split_values
        left_values = [
            value
            for index, value in enumerate(vocabularies[feature_index])
            if (index in split_values) != invert_split
        ]
        yield node._replace(feature=FEATURES[feature_index], left_values=left_values)
        if invert_split:
            children.reverse()
    else:
        yield node._replace(feature=FEATURES[feature_index], threshold=split_values[0])
    for side, child_id in enumerate(children):
        yield from _convert_subtree(
            saved_nodes, vocabularies, child_id, 2 * node_no + side
        )
