"""Streaming services for event scoring, anomaly rates and alerting.

The deployed tree is reloaded for every micro-batch, so a new version takes effect without a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.operators.joins import skew_safe_left_join, prefilter_by_keys
from wardwatch.plans.scoring import deployed_tree, score_events, quarantine_undated
from wardwatch.schemas import (
    EVENT_FIELDS,
    HEALTH_EVENTS,
    LOCATION_COORDINATES,
    MODEL_NODES,
    PREDICTIONS,
    TableSchema,
)
from wardwatch.session import cached, run_concurrently
from wardwatch.sources.tables import KeyedTable, ParquetTable
from wardwatch.streaming.service import await_all, start

RATE_WINDOW = "60 minutes"
RATE_SLIDE = "10 minutes"

ANOMALY_RATES = TableSchema(
    "anomaly_rates",
    "window_start timestamp_ntz, event_type string, event_count bigint, anomaly_count bigint",
    key=("window_start", "event_type"),
)
ALERTS = TableSchema(
    "alerts",
    "id bigint, event_type string, severity string, location string, ingested_at timestamp_ntz, lat double, lon double",
    key=("id",),
)
# Join state: events and predictions that have no match yet. is_flagged is null when there is no prediction.
UNMATCHED_ROWS = TableSchema(
    "unmatched",
    "id bigint, event_type string, severity string, location string, ingested_at timestamp_ntz, is_flagged boolean",
    key=("id",),
)


def start_scoring(deployment: Deployment) -> StreamingQuery:
    """Start a query that scores each event once, including late arrivals, or quarantines it if it has no timestamp."""
    predictions_table = deployment.table(PREDICTIONS).create()

    def score_batch(batch_df: DataFrame, batch_key: str) -> None:
        run_concurrently(
            deployment.spark,
            [
                lambda: predictions_table.append_new(
                    score_events(batch_df, deployed_tree(deployment)), batch_key
                ),
                lambda: quarantine_undated(deployment, batch_df, batch_key),
            ],
        )

    events_df = deployment.stream(HEALTH_EVENTS, "id", *EVENT_FIELDS, "ingested_at")
    return start(
        deployment,
        "scoring",
        events_df,
        score_batch,
        interval=deployment.settings.scoring_interval,
    )


def start_anomaly_rates(deployment: Deployment) -> StreamingQuery:
    """Start a query that counts events and anomalies per event type in sliding windows, including late data."""
    table = deployment.keyed_table(ANOMALY_RATES)

    def accumulate_counts(batch_df: DataFrame, batch_key: str) -> None:
        # Pre-aggregate into tumbling panes so that only the counts are expanded to the six overlapping windows.
        increments_df = (
            batch_df.withColumn(
                "is_anomaly", deployed_tree(deployment).flag("ingested_at")
            )
            .groupBy(
                window("ingested_at", RATE_SLIDE).start.alias("pane"), "event_type"
            )
            .agg(
                count("*").alias("event_count"),
                F.sum("is_anomaly").alias("anomaly_count"),
            )
            .groupBy(
                window("pane", RATE_WINDOW, RATE_SLIDE).start.alias("window_start"),
                "event_type",
            )
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("anomaly_count").alias("anomaly_count"),
            )
        )
        table.accumulate(
            increments_df, batch_key, event_count=F.sum, anomaly_count=F.sum
        )

    events_df = deployment.stream(HEALTH_EVENTS, *EVENT_FIELDS, "ingested_at")
    return start(deployment, ANOMALY_RATES.name, events_df, accumulate_counts)


def get_current_anomaly_rates(deployment: Deployment) -> DataFrame:
    """Return the current counts and ``anomaly_rate`` for each window and event type."""
    return (
        deployment.keyed_table(ANOMALY_RATES)
        .read()
        .selectExpr("*", "anomaly_count / event_count AS anomaly_rate")
    )


def start_alerts(deployment: Deployment) -> StreamingQuery:
    """Start a query that appends one alert per flagged event, whether the event or its prediction arrives first.

    A stream-stream join would keep unbounded state without a watermark and drop late predictions with one.
    IDs are unique on both sides, so each row is instead buffered in a state table only until it is matched.

    Rescoring overwrites predictions whose events have already been evicted from the join state. IDs flagged by a
    rescore are therefore looked up in the events table, and an alert is added for any that do not have one.
    """
    alerts_table = deployment.table(ALERTS).create()
    state_table = deployment.keyed_table(UNMATCHED_ROWS)
    is_alert = expr("is_paired AND is_flagged")
    is_state_change = expr(
        "(NOT is_paired AND NOT has_waited) OR (is_paired AND has_waited)"
    )

    def append_alerts(df: DataFrame, batch_key: str) -> None:
        alerts_table.append_new(
            skew_safe_left_join(df, deployment.places(), ["location"], spread_by="id"),
            batch_key,
        )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        rescored_ids_df = batch_df.filter("is_rescored").select("id")
        if (
            _has_overwrite_commit(deployment.table(PREDICTIONS))
            and not rescored_ids_df.isEmpty()
        ):
            stored_events_df = prefilter_by_keys(
                deployment.read(HEALTH_EVENTS), rescored_ids_df, ["id"]
            )
            # The suffix marks this as a separate stream, so its alerts are deduplicated against others and vice versa.
            append_alerts(
                stored_events_df.join(rescored_ids_df, "id", "left_semi"),
                f"{batch_key}-rescored",
            )
        incoming_df = batch_df.filter("is_rescored IS NULL").drop("is_rescored")
        with cached(
            _join_events_and_flags(incoming_df, state_table).filter(
                is_alert | is_state_change
            )
        ) as joined_df:
            append_alerts(joined_df.filter(is_alert), batch_key)
            # Update the state last so that a replayed batch can still match the buffered rows.
            state_changes_df = joined_df.filter(is_state_change).withColumnRenamed(
                "is_paired", "is_removed"
            )
            state_table.upsert(state_changes_df, batch_key)

    rescored_df = deployment.table(PREDICTIONS).stream_replacements(
        deployment.settings.max_batch_bytes
    )
    stream_df = (
        deployment.stream(
            HEALTH_EVENTS, "id", "event_type", "severity", "location", "ingested_at"
        )
        .unionByName(
            deployment.stream(PREDICTIONS, "id", "is_anomaly <=> 1 AS is_flagged"), True
        )
        .unionByName(
            rescored_df.filter("is_anomaly = 1").selectExpr(
                "id", "true AS is_rescored"
            ),
            True,
        )
    )
    return start(deployment, ALERTS.name, stream_df, process_batch)


def _has_overwrite_commit(table: ParquetTable) -> bool:
    return any(commit.replaces for commit in table.commits().current)


def _join_events_and_flags(
    incoming_df: DataFrame, state_table: KeyedTable
) -> DataFrame:
    """Full outer join events and predictions, both incoming and buffered, returning one row per ID."""
    combined_df = incoming_df.withColumn("has_waited", lit(False))
    if not state_table.is_new():
        buffered_df = prefilter_by_keys(
            state_table.read(), incoming_df, UNMATCHED_ROWS.key
        )
        combined_df = combined_df.unionByName(
            buffered_df.withColumn("has_waited", lit(True))
        )
    has_event = "event_type IS NOT NULL"
    has_flag = "is_flagged IS NOT NULL"
    events_df = combined_df.filter(has_event).drop("is_flagged")
    flags_df = combined_df.filter(has_flag).selectExpr(
        "id", "is_flagged", "has_waited AS flag_has_waited"
    )
    return events_df.join(flags_df, "id", "full").selectExpr(
        *UNMATCHED_ROWS.columns,
        f"{has_event} AND {has_flag} AS is_paired",
        "coalesce(has_waited OR flag_has_waited, false) AS has_waited",
    )


def score_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring service to score each stored event once, and return the predictions."""
    deployment = Deployment.scratch(spark, data_dir, HEALTH_EVENTS, MODEL_NODES)
    await_all(start_scoring(deployment))
    return deployment.read(PREDICTIONS).select("id", "is_anomaly")


def stream_sliding_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate per event type over one-hour windows that slide every ten minutes."""
    deployment = Deployment.scratch(spark, data_dir, HEALTH_EVENTS, MODEL_NODES)
    await_all(start_anomaly_rates(deployment))
    return get_current_anomaly_rates(deployment)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and prediction streams and return one alert per flagged event."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, PREDICTIONS, LOCATION_COORDINATES
    )
    await_all(start_alerts(deployment))
    return deployment.read(ALERTS)
