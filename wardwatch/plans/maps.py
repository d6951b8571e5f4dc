"""Dashboard map datasets: current and historical markers, heatmap cells, and unmapped locations.

Events are always aggregated per location before being joined to the coordinates, so a high-volume
location cannot skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, explode, expr, struct, to_date

from wardwatch.functions.literals import array_literal
from wardwatch.functions.markers import (
    marker_color,
    marker_columns,
    latest_record_in_group,
)
from wardwatch.functions.times import to_week_start
from wardwatch.operators.calendar import explode_days, summarise_days
from wardwatch.operators.proximity import fuzzy_join
from wardwatch.plans.dashboard import count_by
from wardwatch.schemas import HEALTH_EVENTS, LOCATION_COORDINATES
from wardwatch.session import materialize
from wardwatch.sources.tables import read_tables

ZOOM_CELL_DEGREES = (1, 4, 16)
MAX_SUGGESTION_EDITS = 2


def markers(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return a heatmap point and a coloured, labelled marker for the latest event at each known location."""
    by_severity = events.groupBy("location", "severity").agg(
        latest_record_in_group("severity").alias("event")
    )
    latest = by_severity.groupBy("location").agg(F.max("event").alias("event"))
    geocoded = latest.join(places, "location").select(
        "location", "lat", "lon", "event.severity", "event.ingested_at"
    )
    return geocoded.select("*", *marker_columns())


def marker_history(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return each known location's end-of-day marker, forward-filling days without events."""
    by_severity, days = summarise_days(
        events, latest_record_in_group("severity").alias("event"), by=["severity"]
    )
    daily = by_severity.groupBy("location", "day").agg(F.max("event").alias("event"))
    cumulative_window = Window.partitionBy("location").orderBy("day")
    return (
        explode_days(places, days)
        .join(daily, ["location", "day"], "left")
        .withColumn("event", F.max("event").over(cumulative_window))
        .filter("event IS NOT NULL")
        .select("*", "event.*")
        .withColumn("age_days", datediff("day", to_date("ingested_at")))
        .select(
            "day",
            "location",
            "id",
            "severity",
            marker_color(),
            "age_days",
            "lat",
            "lon",
        )
    )


def heat_cells(
    events: DataFrame,
    places: DataFrame,
    cell_degrees: Sequence[int] = ZOOM_CELL_DEGREES,
) -> DataFrame:
    """Aggregate weekly event counts per grid cell, for each cell size."""
    weekly = (
        events.filter("ingested_at IS NOT NULL")
        .groupBy("location", to_week_start("ingested_at"))
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(severity = 'high') AS high_count"),
        )
    )
    return (
        weekly.join(places, "location")
        .withColumn("cell_degrees", explode(array_literal(cell_degrees, "int")))
        .selectExpr(
            "*",
            "int(floor(lat / cell_degrees)) AS cell_y",
            "int(floor(lon / cell_degrees)) AS cell_x",
        )
        .groupBy("cell_degrees", "week_start", "cell_y", "cell_x")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("high_count").alias("high_count"),
            count("*").alias("location_count"),
        )
    )


def unknown_places(
    events: DataFrame, places: DataFrame, max_edits: int = MAX_SUGGESTION_EDITS
) -> DataFrame:
    """Return locations without coordinates, each with the closest known location by edit distance, if any.

    Matching ignores case and leading or trailing spaces.
    """
    unmapped = materialize(
        count_by(events, "location").join(places, "location", "left_anti")
    )
    unmapped_names = unmapped.selectExpr("location", "lower(trim(location)) AS name")
    known_names = places.selectExpr(
        "location AS suggestion", "lower(trim(location)) AS known_name"
    )
    best_matches = (
        fuzzy_join(unmapped_names, known_names, max_edits)
        .groupBy("location")
        .agg(F.min(struct("edit_distance", "suggestion")).alias("best"))
    )
    return unmapped.join(best_matches, "location", "left").select(
        "location", "event_count", "best.suggestion", "best.edit_distance"
    )


def event_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker for the latest event at each known location."""
    return markers(*read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES))


def daily_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the map markers at the end of each day."""
    return marker_history(
        *read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )


def heat_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly heatmap cells at three zoom levels."""
    return heat_cells(
        *read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations without coordinates, with fuzzy-match suggestions from the known locations."""
    return unknown_places(
        *read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )
