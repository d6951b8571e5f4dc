"""Migration of a live deployment: reuse its tables, backfill in batch, then cut over to streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.plans.ingest import backfill
from wardwatch.schemas import (
    EVENT_KEY,
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    TOPIC_MESSAGES,
)
from wardwatch.streaming.ingest import start_ingest
from wardwatch.streaming.scoring import ALERTS, start_alerts, start_scoring
from wardwatch.streaming.service import await_all


def start_takeover(deployment: Deployment) -> list[StreamingQuery]:
    """Backfill retained topic messages, then start ingest, scoring and alerts, processing each event once per stage.

    Both the backfill and streaming ingest use the producer timestamp, so the cutover point does not affect the
    results. Existing predictions are preserved, and legacy events without one are scored.
    """
    deployment = deployment.with_settings(date_by_sender=True)
    backfill(deployment)
    queries = []
    for start_service in (start_ingest, start_scoring, start_alerts):
        queries.append(start_service(deployment))
        if deployment.settings.drain:
            # An availableNow query only reads data committed before it starts, so upstream must finish first.
            await_all(queries[-1])
    return queries


def build_event_audit(deployment: Deployment) -> DataFrame:
    """Return each stored event with its prediction and its counts of routed copies and alerts."""
    copy_counts_df = (
        deployment.derived_topics()
        .read()
        .groupBy(*EVENT_KEY)
        .agg(count("*").alias("copies"))
    )
    alert_counts_df = (
        deployment.read(ALERTS).groupBy("id").agg(count("*").alias("alerts"))
    )
    events_df = deployment.read(HEALTH_EVENTS)
    # Legacy events have no topic position. Exclude them from the copy count join to avoid null-key skew.
    legacy_df = events_df.filter("pos IS NULL").withColumn("old_id", col("id"))
    ingested_df = (
        events_df.filter("pos IS NOT NULL")
        .join(copy_counts_df, list(EVENT_KEY), "left")
        .fillna(0, ["copies"])
    )
    return (
        legacy_df.unionByName(ingested_df, allowMissingColumns=True)
        .join(deployment.read(PREDICTIONS), "id", "left")
        .join(alert_counts_df, "id", "left")
        .selectExpr(
            "old_id",
            *EVENT_KEY,
            "id",
            "ingested_at",
            "is_anomaly",
            "copies",
            "ifnull(alerts, 0) AS alerts"
        )
    )


def take_over_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the tables and topic in ``data_dir`` and return an audit record for each event."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, PREDICTIONS, TOPIC_MESSAGES, MODEL_NODES
    )
    await_all(*start_takeover(deployment))
    return build_event_audit(deployment)
