"""Evaluation reports for the saved trees: quality metrics, error analysis, node traffic and feature importance.

Each report scores a table in one pass and keeps only counts. Downstream windows hold at most one
row per tree node.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
)

from wardwatch.functions.literals import inline_rows, create_literal_df
from wardwatch.models.features import FEATURES, unpivot_categories, usable_rows
from wardwatch.models.metrics import confusion_counts
from wardwatch.models.tree import Tree, load_latest_tree, iter_tree_batches
from wardwatch.schemas import HEALTH_EVENTS, MODEL_NODES, TRAINING_EVENTS
from wardwatch.session import materialize
from wardwatch.sources.tables import read_tables

CALIBRATION_BANDS = 10


def version_quality(training_events: DataFrame, model_nodes: DataFrame) -> DataFrame:
    """Compute each tree's confusion matrix, accuracy, precision and recall on the usable labelled rows."""
    batch_results = [
        materialize(_evaluate_trees(training_events, trees))
        for trees in iter_tree_batches(model_nodes)
    ]
    return reduce(DataFrame.union, batch_results)


def version_changes(events: DataFrame, model_nodes: DataFrame) -> DataFrame:
    """Compare each model version's predictions with the previous version's, per event type."""
    batch_results = [
        materialize(_compare_version_predictions(events, trees))
        for trees in iter_tree_batches(model_nodes, overlap=1)
    ]
    return reduce(DataFrame.union, batch_results)


def _evaluate_trees(training_events: DataFrame, trees: list[Tree]) -> DataFrame:
    prediction_counts = (
        usable_rows(training_events)
        .withColumn("flags", array(*(tree.flag("event_time") for tree in trees)))
        .groupBy("is_anomaly", "flags")
        .agg(count("*").alias("n"))
        .selectExpr("*", "posexplode(flags) AS (slot, prediction)")
    )
    versions = enumerate(tree.version for tree in trees)
    return (
        create_literal_df(
            training_events.sparkSession, versions, "slot int, model_version bigint"
        )
        .join(prediction_counts, "slot", "left")
        .groupBy("model_version")
        .agg(*confusion_counts(weight="n"))
        .selectExpr(
            "*",
            "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
            "try_divide(tp, tp + fp) AS precision_rate",
            "try_divide(tp, tp + fn) AS recall_rate",
        )
    )


def _compare_version_predictions(events: DataFrame, trees: list[Tree]) -> DataFrame:
    version_pairs = [
        (index, new.version, old.version)
        for index, (old, new) in enumerate(pairwise(trees))
    ]
    return (
        events.filter("ingested_at IS NOT NULL")
        .withColumn("flags", array(*(tree.flag("ingested_at") for tree in trees)))
        .groupBy("event_type", "flags")
        .agg(count("*").alias("n"))
        .select(
            "*",
            inline_rows(
                version_pairs, "slot int, model_version bigint, previous_version bigint"
            ),
        )
        .selectExpr("*", "flags[slot] AS old", "flags[slot + 1] AS new")
        .groupBy("model_version", "event_type", "previous_version")
        .agg(
            expr("sum(n) AS event_count"),
            expr("sum(if(old = 1 AND new = 1, n, 0)) AS both_flagged"),
            expr("sum(if(old <> 1 AND new = 1, n, 0)) AS newly_flagged"),
            expr("sum(if(old = 1 AND new <> 1, n, 0)) AS no_longer_flagged"),
        )
    )


def error_slices(training_events: DataFrame, tree: Tree) -> DataFrame:
    """Count false positives and false negatives for every value of each categorical feature, including null."""
    scored = usable_rows(training_events).withColumn(
        "error", tree.flag("event_time") - col("is_anomaly")
    )
    return (
        unpivot_categories(scored, "error")
        .groupBy("feature", "category")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(error = 1) AS false_alarms"),
            expr("count_if(error = -1) AS misses"),
        )
        .selectExpr("*", "(false_alarms + misses) / row_count AS error_rate")
    )


def threshold_curve(training_events: DataFrame, tree: Tree) -> DataFrame:
    """Compute the precision-recall curve, using each terminal node's anomaly share as an inclusive threshold."""
    node_cutoffs = tree.to_rows(training_events.sparkSession).selectExpr(
        "node_no", "anomaly_share AS cutoff"
    )
    cumulative_window = Window.orderBy(desc("cutoff"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _count_labels_by_terminal_node(training_events, tree)
        .join(node_cutoffs, "node_no")
        .groupBy("cutoff")
        .agg(
            F.sum("training_rows").alias("rows_here"),
            F.sum("training_anomalies").alias("anomalies_here"),
        )
        .select(
            row_number().over(cumulative_window).alias("cutoff_rank"),
            "cutoff",
            F.sum("rows_here").over(cumulative_window).alias("flagged"),
            F.sum("anomalies_here").over(cumulative_window).alias("true_positives"),
            F.sum("anomalies_here").over(unbounded_window).alias("anomalies"),
        )
        .selectExpr(
            "*",
            "true_positives / flagged AS precision_rate",
            "try_divide(true_positives, anomalies) AS recall_rate",
        )
        .drop("anomalies")
    )


def calibration(
    training_events: DataFrame, tree: Tree, bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compare the predicted and observed anomaly rates in each probability band."""
    band = least(floor(col("anomaly_share") * bands), lit(bands - 1)).cast("int")
    return (
        _count_labels_by_terminal_node(training_events, tree)
        .join(tree.to_rows(training_events.sparkSession), "node_no")
        .groupBy(band.alias("band"))
        .agg(
            expr("sum(training_rows) AS row_count"),
            expr(
                "sum(training_rows * anomaly_share) / sum(training_rows) AS claimed_share"
            ),
            expr("sum(training_anomalies) / sum(training_rows) AS observed_share"),
        )
    )


def node_traffic(
    training_events: DataFrame, events: DataFrame, tree: Tree
) -> DataFrame:
    """Count the labelled rows, labelled anomalies and stored events that pass through each node."""
    stored_counts = (
        events.filter("ingested_at IS NOT NULL")
        .withColumn("node_no", tree.last_node("ingested_at"))
        .groupBy("node_no")
        .agg(count("*").alias("stored_events"))
    )
    terminal_counts = _count_labels_by_terminal_node(training_events, tree).unionByName(
        stored_counts, allowMissingColumns=True
    )
    nodes = tree.to_rows(events.sparkSession).select("node_no")
    return nodes.join(_visits(terminal_counts), "node_no", "left").fillna(0)


def feature_importance(training_events: DataFrame, tree: Tree) -> DataFrame:
    """Compute each feature's share of the tree's total Gini impurity decrease on the labelled rows."""
    spark = training_events.sparkSession
    splits = [
        (n, node.feature)
        for n, node in tree.nodes.items()
        if 2 * n in tree.nodes and 2 * n + 1 in tree.nodes
    ]
    # Equal to the node's impurity minus its children's, but exactly 0 for an uninformative split.
    gain_expr = "2 * pow(max(share) - min(share), 2) * min(training_rows) * max(training_rows) / sum(training_rows)"
    gains = (
        _visits(_count_labels_by_terminal_node(training_events, tree))
        .selectExpr(
            "node_no DIV 2 AS node_no",
            "training_rows",
            "training_anomalies / training_rows AS share",
        )
        .groupBy("node_no")
        .agg(expr(gain_expr).alias("gain"))
    )
    split_gains = create_literal_df(
        spark, splits, "node_no bigint, feature string"
    ).join(gains, "node_no", "left")
    return (
        create_literal_df(spark, zip(FEATURES), "feature string")
        .join(split_gains, "feature", "left")
        .groupBy("feature")
        .agg(count("node_no").alias("split_count"), F.sum("gain").alias("gain"))
        .selectExpr(
            "feature",
            "split_count",
            "coalesce(try_divide(gain, sum(gain) OVER ()), 0) AS importance",
        )
    )


def _count_labels_by_terminal_node(training_events: DataFrame, tree: Tree) -> DataFrame:
    """Count the usable rows and labelled anomalies per terminal node."""
    by_node = (
        usable_rows(training_events)
        .withColumn("node_no", tree.last_node("event_time"))
        .groupBy("node_no")
    )
    return by_node.agg(
        count("*").alias("training_rows"),
        F.sum("is_anomaly").alias("training_anomalies"),
    )


def _visits(terminal_counts: DataFrame) -> DataFrame:
    """Roll up each terminal node's counts to all its ancestors. The parent of node ``n`` is ``n // 2``."""
    path_to_root = expr(
        "transform(sequence(0, length(bin(node_no)) - 1), up -> shiftright(node_no, up))"
    )
    totals = [
        F.sum(name).alias(name) for name in terminal_counts.columns if name != "node_no"
    ]
    return (
        terminal_counts.withColumn("node_no", explode(path_to_root))
        .groupBy("node_no")
        .agg(*totals)
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model version on the labelled training events."""
    training_events, model_nodes = read_tables(
        spark, data_dir, TRAINING_EVENTS, MODEL_NODES
    )
    return version_quality(training_events, model_nodes)


def model_version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events on which consecutive model versions disagree, as a pre-rollout check."""
    events, model_nodes = read_tables(spark, data_dir, HEALTH_EVENTS, MODEL_NODES)
    return version_changes(events, model_nodes)


def model_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the deployed model's errors by event type, location, severity and details."""
    training_events, model_nodes = read_tables(
        spark, data_dir, TRAINING_EVENTS, MODEL_NODES
    )
    return error_slices(training_events, load_latest_tree(model_nodes))


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's precision-recall curve, for choosing an alert threshold."""
    training_events, model_nodes = read_tables(
        spark, data_dir, TRAINING_EVENTS, MODEL_NODES
    )
    return threshold_curve(training_events, load_latest_tree(model_nodes))


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled and live events per node of the deployed tree, to find unused or overloaded branches."""
    training_events, events, model_nodes = read_tables(
        spark, data_dir, TRAINING_EVENTS, HEALTH_EVENTS, MODEL_NODES
    )
    return node_traffic(training_events, events, load_latest_tree(model_nodes))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of each of the eight features in the deployed tree."""
    training_events, model_nodes = read_tables(
        spark, data_dir, TRAINING_EVENTS, MODEL_NODES
    )
    return feature_importance(training_events, load_latest_tree(model_nodes))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the deployed tree's predicted probabilities are calibrated."""
    training_events, model_nodes = read_tables(
        spark, data_dir, TRAINING_EVENTS, MODEL_NODES
    )
    return calibration(training_events, load_latest_tree(model_nodes))
