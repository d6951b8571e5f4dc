"""Datasets for the dashboard's banner, lists and charts, and the job that publishes them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, grouping_id, lit

from wardwatch.deployment import Deployment
from wardwatch.functions.markers import (
    marker_columns,
    latest_record,
    latest_record_in_group,
)
from wardwatch.functions.times import to_week_start
from wardwatch.operators.numbering import with_rank
from wardwatch.plans.retention import expired_counts
from wardwatch.schemas import EVENT_FIELDS, HEALTH_EVENTS, LOCATION_COORDINATES
from wardwatch.session import materialize, run_concurrently
from wardwatch.sources.commits import CommitSnapshot
from wardwatch.sources.tables import read_table

# Schemas of the six published panel tables.
PANELS = {
    "locations": "location string, event_count bigint",
    "severities": "location string, severity string, event_count bigint",
    "types": "event_type string, event_count bigint",
    "type_shares": "event_type string, share double",
    "latest": "location string, severity string, ingested_at timestamp_ntz",
    "map": (
        "location string, severity string, ingested_at timestamp_ntz, lat double, lon double, "
        "color string, heat_weight int, popup string"
    ),
}


def count_by(events: DataFrame, *columns: str) -> DataFrame:
    """Compute ``event_count`` for each combination of non-null values in ``columns``."""
    return (
        events.dropna(subset=columns)
        .groupBy(*columns)
        .agg(count("*").alias("event_count"))
    )


def rank_by_event_count(events: DataFrame, column: str) -> DataFrame:
    """Count events per value of ``column`` and rank the values as ``display_order``. Scales to high cardinality."""
    return with_rank(
        count_by(events, column), [desc("event_count"), column], "display_order"
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add each row's ``share`` of the total ``event_count``."""
    total = counts.agg(F.sum("event_count")).scalar()
    return counts.withColumn("share", col("event_count") / total)


def ranked_locations(events: DataFrame) -> DataFrame:
    """Rank locations by descending event count."""
    return rank_by_event_count(events, "location")


def location_severities(events: DataFrame) -> DataFrame:
    """Count events per location and severity."""
    return count_by(events, "location", "severity")


def ranked_types(events: DataFrame) -> DataFrame:
    """Return the count and share of each event type, ranked by descending count."""
    return with_share(rank_by_event_count(events, "event_type")).select(
        "event_type", "event_count", "share", "display_order"
    )


def newest_event(events: DataFrame) -> DataFrame:
    """Return the latest event, if any. Scans two narrow columns to find its id, then fetches the full row."""
    latest_rows = (
        events.orderBy(desc_nulls_last("ingested_at"), desc("id")).select("id").take(1)
    )
    return events.filter(col("id").isin([row.id for row in latest_rows])).select(
        "id", *EVENT_FIELDS, "ingested_at"
    )


def latest_state(events: DataFrame) -> DataFrame:
    """Return the latest non-null value of each column per location, in one streaming-compatible aggregation.

    Only ``details`` can come from an older event: the other columns are never null, or sort nulls last.
    """
    return (
        events.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(
            latest_record("event_type", "severity").alias("event"),
            latest_record("details", where="details IS NOT NULL").alias("described"),
        )
        .select(
            "location",
            "event.id",
            "event.event_type",
            "event.severity",
            "described.details",
            "event.ingested_at",
        )
    )


def count_cube(events: DataFrame) -> DataFrame:
    """Count events for all 16 grouping sets of week, location, type and severity.

    Events are pre-aggregated at the finest grain, so the cube's 16x expansion applies only to that summary.
    """
    dimensions = ["week_start", "location", "event_type", "severity"]
    return (
        events.groupBy(to_week_start("ingested_at"), *dimensions[1:])
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("event_count"),
        )
        .select("rolled_up", *dimensions, "event_count")
    )


def summarise_events(events: DataFrame) -> DataFrame:
    """Aggregate the panels' input: ``event_count`` and the latest ``event`` per location, severity and type."""
    return events.groupBy("location", "severity", "event_type").agg(
        count("*").alias("event_count"),
        latest_record_in_group("location", "severity").alias("event"),
    )


def build_panels(summary: DataFrame, coordinates: DataFrame) -> dict[str, DataFrame]:
    """Build all six panels from one materialized summary so they reflect the same snapshot."""
    total = F.sum("event_count").alias("event_count")
    with_location = summary.filter("location IS NOT NULL")
    type_counts = summary.groupBy("event_type").agg(total)
    display_columns = ["event.location", "event.severity", "event.ingested_at"]
    markers = (
        with_location.groupBy("location")
        .agg(F.max("event").alias("event"))
        .select(display_columns)
    )
    return {
        "locations": with_location.groupBy("location").agg(total),
        "severities": with_location.groupBy("location", "severity").agg(total),
        "types": type_counts,
        "type_shares": with_share(type_counts).drop("event_count"),
        "latest": summary.orderBy(desc("event")).limit(1).select(display_columns),
        "map": markers.join(coordinates, "location").select("*", *marker_columns()),
    }


def write_panels(deployment: Deployment, summary: DataFrame, path: str) -> None:
    """Write each panel as a separate table under ``path``."""
    panels = build_panels(summary, deployment.places())
    run_concurrently(
        deployment.spark,
        [partial(df.write.parquet, f"{path}/{name}") for name, df in panels.items()],
    )


def publish_panels(deployment: Deployment) -> DataFrame:
    """Write the six panel tables, commit them atomically and return the published rows.

    Counts include expired events.
    """
    events = deployment.table(HEALTH_EVENTS).pinned()
    counts = expired_counts(deployment, events)
    expired = counts.selectExpr(
        "location", "severity", "event_type", "expired_events", "NULL AS event"
    )
    summary = materialize(summarise_events(events.read()).union(expired))
    get_dashboard_commits(deployment).add(
        partial(write_panels, deployment, summary), replaces=True
    )
    return union_published_panels(deployment).drop("popup")


def union_published_panels(deployment: Deployment) -> DataFrame:
    """Union the published panels into one DataFrame. Columns missing from a ``panel`` are null."""
    tagged_panels = [
        df.withColumn("panel", lit(name))
        for name, df in read_published_panels(deployment).items()
    ]
    count_columns = [
        "panel",
        "location",
        "event_type",
        "severity",
        "event_count",
        "share",
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_panels,
    )
    return combined.select(
        *count_columns, "ingested_at", "lat", "lon", "color", "popup"
    )


def read_published_panels(deployment: Deployment) -> dict[str, DataFrame]:
    """Read the panels from the last successful refresh."""
    commits = get_dashboard_commits(deployment).all
    if not commits:
        raise FileNotFoundError("the dashboard has not been published yet")
    path = commits[-1].path
    return {
        name: deployment.spark.read.schema(ddl).parquet(f"{path}/{name}")
        for name, ddl in PANELS.items()
    }


def get_dashboard_commits(deployment: Deployment) -> CommitSnapshot:
    """Return the dashboard's commits, each of which contains all six panels."""
    return CommitSnapshot(deployment.folder("dashboard"))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by descending event count for the header list."""
    return ranked_locations(read_table(spark, data_dir, HEALTH_EVENTS))


def severity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per location and severity for the grouped bar chart."""
    return location_severities(read_table(spark, data_dir, HEALTH_EVENTS))


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each event type for the bar and pie charts."""
    return ranked_types(read_table(spark, data_dir, HEALTH_EVENTS))


def most_recent_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored event for the banner."""
    return newest_event(read_table(spark, data_dir, HEALTH_EVENTS))


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each location."""
    return latest_state(read_table(spark, data_dir, HEALTH_EVENTS))


def dashboard_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for every combination of dashboard filters."""
    return count_cube(read_table(spark, data_dir, HEALTH_EVENTS))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish all six panels from a single snapshot of the events table."""
    return publish_panels(
        Deployment.scratch(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )
