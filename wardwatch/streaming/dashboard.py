"""Streaming services that update the dashboard tables as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.functions.markers import marker_color
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.plans.dashboard import (
    latest_state,
    publish_panels,
    get_dashboard_commits,
    summarise_events,
    union_published_panels,
    write_panels,
)
from wardwatch.schemas import HEALTH_EVENTS, LOCATION_COORDINATES, TableSchema
from wardwatch.streaming.service import await_all, start, start_upserts

LIVE_COUNTS = TableSchema(
    "live_counts",
    "panel string, location string, severity string, event_type string, event_count bigint",
    key=("panel", "location", "severity", "event_type"),
)
LIVE_MARKERS = TableSchema(
    "live_markers",
    "location string, lat double, lon double, id bigint, severity string, ingested_at timestamp_ntz, "
    "color string, details string",
    key=("location",),
)
HOURLY_COUNTS = TableSchema(
    "hourly_counts",
    "window_start timestamp_ntz, severity string, window_end timestamp_ntz, event_count bigint",
    key=("window_start", "severity"),
)


def start_live_dashboard(deployment: Deployment) -> StreamingQuery:
    """Publish all six panels together after every batch of events.

    Each commit includes the summary that its panels were built from, which the next batch updates incrementally.
    The panels and the service's state are therefore committed atomically.
    """

    def refresh_panels(events: DataFrame, batch: str) -> None:
        commits, summary = get_dashboard_commits(deployment), summarise_events(events)
        read_summary = deployment.spark.read.schema(summary.schema).parquet
        if previous_commit := next(
            (
                commit
                for commit in reversed(commits.all)
                if commit.shares_stream_with(batch)
            ),
            None,
        ):
            grouped_summaries = summary.union(
                read_summary(f"{previous_commit.path}/summary")
            ).groupBy("location", "severity", "event_type")
            summary = grouped_summaries.agg(
                F.sum("event_count").alias("event_count"), F.max("event").alias("event")
            )

        def write_commit(path: str) -> None:
            summary.write.parquet(f"{path}/summary")
            write_panels(deployment, read_summary(f"{path}/summary"), path)

        commits.add(write_commit, replaces=True, batch=batch)

    events = deployment.stream(
        HEALTH_EVENTS, "id", "location", "severity", "event_type", "ingested_at"
    )
    return start(deployment, "dashboard", events, refresh_panels)


def start_live_counts(deployment: Deployment) -> StreamingQuery:
    """Count events per location, per location and severity, and per type, in one stateful aggregation."""
    panel_keys_expr = """stack(3,
        'locations',  location, NULL,     NULL,
        'severities', location, severity, NULL,
        'types',      NULL,     NULL,     event_type) AS (panel, location, severity, event_type)"""
    counts = (
        deployment.stream(HEALTH_EVENTS, "location", "severity", "event_type")
        .selectExpr(panel_keys_expr)
        .filter("panel = 'types' OR location IS NOT NULL")
        .groupBy(*LIVE_COUNTS.key)
        .agg(count("*").alias("event_count"))
    )
    return start_upserts(deployment, counts, deployment.keyed_table(LIVE_COUNTS))


def start_live_markers(deployment: Deployment) -> StreamingQuery:
    """Track the latest event per known location. The state holds its timestamp, so a late event cannot overwrite it.

    The state also covers unknown locations, so earlier events still count for a location added to the map later.
    """
    events = deployment.stream(HEALTH_EVENTS)
    locations = broadcast_if_small(deployment.places())
    markers = (
        latest_state(events).join(locations, "location").select("*", marker_color())
    )
    return start_upserts(deployment, markers, deployment.keyed_table(LIVE_MARKERS))


def start_hourly_counts(deployment: Deployment) -> StreamingQuery:
    """Count events per hour and severity, updating a window whenever a late row arrives for it.

    A watermark would evict old windows at the cost of dropping their late rows. Instead, window state is
    persisted to the table at the end of each batch, and only the windows that a batch affects are read.
    """
    table = deployment.keyed_table(HOURLY_COUNTS)

    def process_batch(events: DataFrame, batch: str) -> None:
        counts = events.groupBy(window("ingested_at", "1 hour"), "severity").count()
        changes = counts.selectExpr(
            "window.start AS window_start",
            "severity",
            "window.end AS window_end",
            "count AS event_count",
        )
        table.accumulate(changes, batch, window_end=F.max, event_count=F.sum)

    events = deployment.stream(HEALTH_EVENTS, "ingested_at", "severity")
    return start(deployment, HOURLY_COUNTS.name, events, process_batch)


def serve_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard service over all events and return the six panels as last published."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES
    )
    await_all(start_live_dashboard(deployment))
    if not get_dashboard_commits(deployment).all:
        # A source table with no files never triggers a micro-batch.
        publish_panels(deployment)
    return union_published_panels(deployment)


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's three count tables incrementally instead of recomputing them on every page load."""
    deployment = Deployment.scratch(spark, data_dir, HEALTH_EVENTS)
    await_all(start_live_counts(deployment))
    return deployment.keyed_table(LIVE_COUNTS).read()


def stream_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live map with the latest severity, colour and details for each known location."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES
    )
    await_all(start_live_markers(deployment))
    return deployment.keyed_table(LIVE_MARKERS).read()


def stream_windowed_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per hour and severity, including late rows."""
    deployment = Deployment.scratch(spark, data_dir, HEALTH_EVENTS)
    await_all(start_hourly_counts(deployment))
    return deployment.keyed_table(HOURLY_COUNTS).read()
