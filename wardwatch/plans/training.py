"""Train the anomaly model, evaluate it on a holdout set, and deploy it to the predictor."""

import logging
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from wardwatch.deployment import Deployment
from wardwatch.functions.literals import create_literal_df
from wardwatch.models.features import usable_rows, with_split, with_status
from wardwatch.models.fitting import TrainingSet, decision_tree, with_prediction
from wardwatch.models.metrics import Confusion
from wardwatch.models.store import ModelStore
from wardwatch.plans.scoring import quarantine_undated
from wardwatch.plans.training_data import load_labelled_lines
from wardwatch.schemas import (
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    TRAINING_EVENTS,
    TRAINING_LINES,
    TableSchema,
)
from wardwatch.session import run_concurrently

logger = logging.getLogger(__name__)

REJECTED_TRAINING_EVENTS = TableSchema(
    "rejected_training_events",
    "row_id bigint, event_type string, time_text string, location string, severity string, "
    "details string, is_anomaly int, status string",
    sparse=True,
)
VALIDATION_PREDICTIONS = TableSchema(
    "validation_predictions",
    "row_id bigint, event_type string, event_time timestamp_ntz, location string, severity string, "
    "details string, is_anomaly int, prediction int",
)


def train(deployment: Deployment) -> DataFrame:
    """Fit the decision tree on 80% of the labelled CSV lines, save it, and log its validation accuracy.

    Invalid lines are quarantined. Returns the valid lines with their ``split`` and the reloaded model's
    ``prediction``.
    """
    labelled_df = with_split(
        load_labelled_lines(deployment).filter("status = 'ok'"), TRAINING_LINES.key
    )
    scored_df = with_prediction(
        labelled_df, _fit_and_reload(deployment, labelled_df.filter("split = 'train'"))
    )
    validation_metrics = Confusion.of(scored_df.filter("split = 'validation'"))
    logger.info(
        "validation accuracy %s on %d lines",
        validation_metrics.accuracy,
        validation_metrics.rows,
    )
    return scored_df


def retrain_and_rescore(deployment: Deployment) -> DataFrame:
    """Fit the decision tree on all labelled history, save it, and overwrite the predictions table."""
    history_df = deployment.read(TRAINING_EVENTS)
    events_df = deployment.read(HEALTH_EVENTS)
    rejected_df = with_status(history_df).filter("status <> 'ok'")
    model, *_ = run_concurrently(
        deployment.spark,
        [
            lambda: _fit_and_reload(deployment, usable_rows(history_df)),
            lambda: deployment.table(REJECTED_TRAINING_EVENTS).replace(rejected_df),
            lambda: quarantine_undated(deployment, events_df),
        ],
    )
    scored_df = with_prediction(
        events_df.filter("ingested_at IS NOT NULL"), model, "ingested_at"
    )
    predictions_df = scored_df.selectExpr(
        "id", "prediction AS is_anomaly", "NULL AS model_version"
    )
    return deployment.table(PREDICTIONS).replace(predictions_df)


def deploy_model(deployment: Deployment) -> DataFrame:
    """Append the saved tree to ``model_nodes`` as the latest version, which the predictor then uses."""
    model_nodes = deployment.table(MODEL_NODES).pinned()
    version = model_nodes.last_serial("model_version") + 1
    tree = ModelStore(deployment.spark, deployment.model_dir).load_tree(version)
    return model_nodes.append(tree.to_rows(deployment.spark))


def evaluate(deployment: Deployment) -> DataFrame:
    """Fit the decision tree on the training split and return the confusion matrix and accuracy of both splits.

    The validation rows are written with their predictions for error analysis.
    """
    labelled_df = with_split(
        usable_rows(deployment.read(TRAINING_EVENTS)), TRAINING_EVENTS.key
    )
    train_df = labelled_df.filter("split = 'train'")
    validation_df = labelled_df.filter("split = 'validation'")
    model = TrainingSet.of(train_df).fit(decision_tree())
    scored_validation_df = deployment.table(VALIDATION_PREDICTIONS).replace(
        with_prediction(validation_df, model)
    )

    zero_cells = product(("train", "validation"), (0, 1), (0, 1), [0])
    split_window = Window.partitionBy("split")
    correct_count = expr("sum(if(label = prediction, row_count, 0))")
    return (
        with_prediction(train_df, model)
        .unionByName(scored_validation_df.withColumn("split", lit("validation")))
        .selectExpr("split", "is_anomaly AS label", "prediction", "1 AS n")
        .union(
            create_literal_df(
                deployment.spark,
                zero_cells,
                "split string, label int, prediction int, n int",
            )
        )
        .groupBy("split", "label", "prediction")
        .agg(F.sum("n").alias("row_count"))
        .withColumn("label_rows", F.sum("row_count").over(Window.partitionBy("label")))
        .withColumn(
            "accuracy",
            try_divide(
                correct_count.over(split_window), F.sum("row_count").over(split_window)
            ),
        )
    )


def _fit_and_reload(deployment: Deployment, labelled_df: DataFrame) -> PipelineModel:
    """Fit, save and reload a decision tree, so that evaluation and scoring use the persisted model."""
    store = ModelStore(deployment.spark, deployment.model_dir)
    store.save(TrainingSet.of(labelled_df).fit(decision_tree()))
    return store.load()


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the decision tree on the labelled CSV files and return each line's split and prediction."""
    scored_df = train(Deployment.scratch(spark, data_dir, TRAINING_LINES))
    return scored_df.select(*TRAINING_LINES.key, "is_anomaly", "split", "prediction")


def retrain_and_rescore_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled history and rescore the stored events with the new model."""
    deployment = Deployment.scratch(spark, data_dir, TRAINING_EVENTS, HEALTH_EVENTS)
    return retrain_and_rescore(deployment).select("id", "is_anomaly")


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's confusion matrix and accuracy on the training and validation splits."""
    return evaluate(Deployment.scratch(spark, data_dir, TRAINING_EVENTS))
