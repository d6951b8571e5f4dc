"""Streaming retraining on labelled rows, with promoted models hot-swapped into the running scorer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.functions.literals import create_literal_df
from wardwatch.models.features import usable_rows, with_split
from wardwatch.models.fitting import TrainingSet, decision_tree
from wardwatch.models.metrics import Confusion
from wardwatch.models.store import ModelStore
from wardwatch.models.tree import Tree, load_latest_tree
from wardwatch.schemas import (
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    TRAINING_EVENTS,
    TableSchema,
)
from wardwatch.streaming.scoring import start_scoring
from wardwatch.streaming.service import POLL_SECONDS, await_all, start

LABELLED_HISTORY = TableSchema(
    "labelled_so_far",
    "row_id bigint, event_type string, event_time timestamp_ntz, location string, severity string, "
    "details string, is_anomaly int, split string",
)
MODEL_TRIALS = TableSchema(
    "model_trials",
    "batch string, train_rows bigint, validation_rows bigint, deployed_accuracy double, challenger_accuracy double, "
    "promoted_version bigint",
)


def start_retraining(deployment: Deployment) -> StreamingQuery:
    """Start a query that trains a challenger on the labelled history and promotes it if it is more accurate.

    Retraining runs only once the training set has grown by more than ``retrain_growth`` since the last fit. This
    bounds the total training cost to a constant multiple of the largest fit, regardless of the number of batches.
    """
    history_table = deployment.table(LABELLED_HISTORY)
    trials_table = deployment.table(MODEL_TRIALS)

    def retrain_on_batch(batch_df: DataFrame, batch_key: str) -> None:
        history_table.append(
            with_split(usable_rows(batch_df), TRAINING_EVENTS.key), batch_key
        )
        history_df = history_table.read()
        train_count = history_df.filter("split = 'train'").count()
        last_fit_count = (
            trials_table.read()
            .filter(col("batch") != batch_key)
            .agg(F.max("train_rows"))
            .first()[0]
            or 0
        )
        if train_count > last_fit_count * (1 + deployment.settings.retrain_growth):
            _evaluate_and_promote(deployment, history_df, train_count, batch_key)

    labelled_df = deployment.stream(TRAINING_EVENTS)
    return start(
        deployment,
        "retraining",
        labelled_df,
        retrain_on_batch,
        interval=deployment.settings.scoring_interval,
    )


def _evaluate_and_promote(
    deployment: Deployment, history_df: DataFrame, train_count: int, batch_key: str
) -> None:
    """Train a challenger, record the trial, and promote it if it outperforms the deployed model or none exists.

    Both models are evaluated on the same validation set. Split assignments are stable, so validation rows never
    leak into any model trained by this service.
    """
    spark = deployment.spark
    model_nodes = deployment.table(MODEL_NODES).pinned()
    if model_nodes.has_batch(batch_key):
        return
    challenger_store = ModelStore(spark, deployment.path("challengers"))
    challenger_store.save(
        TrainingSet.of(history_df.filter("split = 'train'")).fit(decision_tree())
    )
    challenger = challenger_store.load_tree(
        model_nodes.last_serial("model_version") + 1
    )

    def evaluate(tree: Tree) -> Confusion:
        return Confusion.of(
            history_df.filter("split = 'validation'").withColumn(
                "prediction", tree.flag("event_time")
            )
        )

    new = evaluate(challenger)
    old = (
        None if model_nodes.is_new() else evaluate(load_latest_tree(model_nodes.read()))
    )
    promote = old is None or new.correct > old.correct
    trial = (
        batch_key,
        train_count,
        new.rows,
        old and old.accuracy,
        new.accuracy,
        challenger.version if promote else None,
    )
    deployment.table(MODEL_TRIALS).append(
        create_literal_df(spark, [trial], MODEL_TRIALS.ddl), batch_key
    )
    if promote:
        model_nodes.append(challenger.to_rows(spark), batch_key)


def start_self_updating_scoring(deployment: Deployment) -> list[StreamingQuery]:
    """Start the retraining query, then start the scoring query once a model is available."""
    retraining_query = start_retraining(deployment)
    has_terminated = False
    while deployment.table(MODEL_NODES).is_new():
        if has_terminated:
            raise ValueError("there are no usable rows to train on")
        has_terminated = retraining_query.awaitTermination(POLL_SECONDS)
    return [retraining_query, start_scoring(deployment)]


def stream_model_hot_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the labelled stream while scoring events, and return each prediction with its model version."""
    deployment = Deployment.scratch(spark, data_dir, TRAINING_EVENTS, HEALTH_EVENTS)
    await_all(*start_self_updating_scoring(deployment))
    return deployment.read(PREDICTIONS)
