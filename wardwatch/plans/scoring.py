"""Batch scoring of stored events with the deployed decision tree.

Events are scored map-side, so only ids and anomaly flags are shuffled.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardwatch.deployment import Deployment
from wardwatch.functions.times import timestamp_literal
from wardwatch.models.features import PIPELINE_COLUMN_NAMES, with_calendar_features
from wardwatch.models.tree import Tree, load_latest_tree
from wardwatch.operators.intervals import asof_join_forward
from wardwatch.operators.joins import without_known
from wardwatch.schemas import (
    EVENT_FIELDS,
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    SCORING_RUNS,
    UNDATED_EVENTS,
    TableSchema,
)
from wardwatch.session import run_concurrently

LOOKBACK = "INTERVAL 10 MINUTES"
EXTRACT_SPAN = "INTERVAL 24 HOURS"

# The predictions schema, extended with the columns that the scheduled and rescoring jobs write.
SCHEDULED_PREDICTIONS = TableSchema(
    PREDICTIONS.name, f"{PREDICTIONS.ddl}, run_id bigint", PREDICTIONS.key
)
MERGED_PREDICTIONS = TableSchema(
    PREDICTIONS.name, f"{PREDICTIONS.ddl}, previous_flag int, action string"
)
FINISHED_RUNS = TableSchema("finished_runs", "run_id bigint", key=("run_id",))
RECENT_EVENTS = TableSchema(
    "recent_events",
    "id bigint, EventType string, Severity string, Details string, Location string, Timestamp timestamp_ntz, "
    "Year int, Month int, Day int, Hour int, in_lookback boolean",
)


def score_events(events: DataFrame, tree: Tree, *extra_columns: str) -> DataFrame:
    """Return one prediction per dated event. The model cannot score events without a timestamp."""
    return events.filter("ingested_at IS NOT NULL").select(
        "id",
        tree.flag("ingested_at").alias("is_anomaly"),
        lit(tree.version).alias("model_version"),
        *extra_columns,
    )


def upsert_predictions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the ``existing`` predictions by id, adding ``previous_flag`` and ``action`` columns."""
    previous = existing.selectExpr(
        "id",
        "is_anomaly AS previous_flag",
        "model_version AS old_version",
        "true AS was_there",
    )
    action_sql = """CASE WHEN is_anomaly IS NULL THEN 'kept'
                     WHEN was_there IS NULL THEN 'inserted'
                     WHEN is_anomaly = previous_flag THEN 'unchanged'
                     ELSE 'updated' END"""
    return updates.join(previous, "id", "full").selectExpr(
        "id",
        "coalesce(is_anomaly, previous_flag) AS is_anomaly",
        "coalesce(model_version, old_version) AS model_version",
        "previous_flag",
        f"{action_sql} AS action",
    )


def assign_scoring_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` of the first run starting at or after each event, dropping events outside its lookback.

    The runs' time range is pushed down to the scan as literals, so a single run reads only ten minutes of events.
    """
    start_bounds = runs.agg(F.min("started_at"), F.max("started_at")).first()
    first_start, last_start = (
        timestamp_literal(bound or datetime.max) for bound in start_bounds
    )
    in_range = events.filter(
        _within_lookback(LOOKBACK, first_start) & (col("ingested_at") <= last_start)
    )
    run_starts = runs.groupBy(col("started_at").alias("mark")).agg(
        F.min("run_id").alias("run_id")
    )
    return asof_join_forward(
        in_range, "ingested_at", run_starts, spread_by="id"
    ).filter(_within_lookback(LOOKBACK, col("mark")))


def deployed_tree(deployment: Deployment) -> Tree:
    return load_latest_tree(deployment.read(MODEL_NODES))


def quarantine_undated(
    deployment: Deployment, events: DataFrame, batch: str = ""
) -> DataFrame:
    """Quarantine the ``events`` that cannot be scored because they have no timestamp."""
    return deployment.table(UNDATED_EVENTS).append_new(
        events.filter("ingested_at IS NULL"), batch
    )


def score_recent(deployment: Deployment) -> DataFrame:
    """Score unscored events from ten minutes before the run time onwards and return the appended rows."""
    recent_events = deployment.read(HEALTH_EVENTS).filter(
        _within_lookback(LOOKBACK, deployment.run_time())
    )
    return (
        deployment.table(PREDICTIONS)
        .create()
        .append_new(score_events(recent_events, deployed_tree(deployment)))
    )


def score_unscored(deployment: Deployment) -> DataFrame:
    """Score every dated event without a prediction, regardless of age, and return the appended rows."""
    events = deployment.read(HEALTH_EVENTS)
    predictions = deployment.table(PREDICTIONS).create()

    def quarantine_unscored_undated() -> None:
        undated_events = events.filter("ingested_at IS NULL")
        quarantine_undated(
            deployment,
            without_known(undated_events, predictions.read(), PREDICTIONS.key),
        )

    append_predictions = partial(
        predictions.append_new, score_events(events, deployed_tree(deployment))
    )
    appended, _ = run_concurrently(
        deployment.spark, [append_predictions, quarantine_unscored_undated]
    )
    return appended


def score_runs(deployment: Deployment) -> DataFrame:
    """Process all pending runs from the run log in one pass and return the predictions table."""
    predictions = deployment.table(SCHEDULED_PREDICTIONS).create()
    finished_runs = deployment.table(FINISHED_RUNS)
    pending_runs = deployment.read(SCORING_RUNS).join(
        finished_runs.read(), "run_id", "left_anti"
    )
    assigned_events = assign_scoring_runs(deployment.read(HEALTH_EVENTS), pending_runs)
    predictions.append_new(
        score_events(assigned_events, deployed_tree(deployment), "run_id")
    )
    finished_runs.append(pending_runs)
    return predictions.read()


def rescore_all(deployment: Deployment) -> DataFrame:
    """Rescore every dated event, upsert the predictions and return the new table with each row's merge action.

    The previous table version stays current until the rewrite is complete.
    """
    updates = score_events(deployment.read(HEALTH_EVENTS), deployed_tree(deployment))
    return deployment.table(MERGED_PREDICTIONS).rewrite(
        lambda existing: upsert_predictions(existing, updates)
    )


def extract_recent(deployment: Deployment) -> DataFrame:
    """Write the last 24 hours of events with the training column names and return them with the original names."""
    events = deployment.read(HEALTH_EVENTS).select("id", *EVENT_FIELDS, "ingested_at")
    run_time = deployment.run_time()
    recent_events = with_calendar_features(
        events.filter(_within_lookback(EXTRACT_SPAN, run_time)), "ingested_at"
    )
    extract = recent_events.withColumn(
        "in_lookback", _within_lookback(LOOKBACK, run_time)
    )
    renamed = extract.withColumnsRenamed(
        {**PIPELINE_COLUMN_NAMES, "ingested_at": "Timestamp"}
    )
    return deployment.table(RECENT_EVENTS).replace(renamed).toDF(*extract.columns)


def _within_lookback(interval: str, run_time: Column) -> Column:
    return col("ingested_at") >= run_time - expr(interval)


def score_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predictor once on the ten minutes up to the latest event and append the predictions."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, PREDICTIONS, MODEL_NODES
    )
    return score_recent(deployment.as_of_newest_event()).select("id", "is_anomaly")


def score_unscored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for stored events that no run has scored."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, PREDICTIONS, MODEL_NODES
    )
    return score_unscored(deployment).select("id", "is_anomaly")


def score_scheduled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged ten-minute runs into an empty predictions table."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, SCORING_RUNS, MODEL_NODES
    )
    return score_runs(deployment).select("id", "is_anomaly", "run_id")


def rescore_and_merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all history after a model change and upsert the results into the predictions table."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, PREDICTIONS, MODEL_NODES
    )
    return rescore_all(deployment).drop("model_version")


def recent_events_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 24 hours of stored events with the model's calendar features."""
    return extract_recent(
        Deployment.scratch(spark, data_dir, HEALTH_EVENTS).as_of_newest_event()
    )
