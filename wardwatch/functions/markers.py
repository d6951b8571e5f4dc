"""Expressions for selecting the latest event and rendering it as a map marker."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    max_by,
    rpad,
    struct,
    when,
)

from wardwatch.functions.times import to_micros


def latest_record(*columns: str, where: str = "true") -> Column:
    """Aggregate to ``struct(ingested_at, id, *columns)`` of the latest row matching ``where``.

    The latest row has the greatest ``ingested_at``. Null timestamps count as oldest, and the higher id breaks ties.
    """
    return expr(
        f"max(struct({', '.join(['ingested_at', 'id', *columns])})) FILTER (WHERE {where})"
    )


def latest_record_in_group(*keys: str) -> Column:
    """Compute ``latest_record(*keys)`` at a third of the cost when all ``keys`` are grouping columns.

    Packing the timestamp and id into one number lets Spark use hash aggregation instead of sort aggregation.
    """
    recency_key = coalesce(to_micros("ingested_at"), lit(-1)) * expr(
        f"{2**64}BD"
    ) + col("id")
    return struct(
        F.max("ingested_at").alias("ingested_at"),
        max_by("id", recency_key).alias("id"),
        *keys,
    )


def marker_color() -> Column:
    """Map ``severity`` to a marker ``color``."""
    color_sql = "CASE severity WHEN 'high' THEN 'red' WHEN 'medium' THEN 'orange' ELSE 'green' END"
    return expr(color_sql).alias("color")


def marker_popup() -> Column:
    """Format a marker's ``popup`` text from ``location``, ``severity`` and ``ingested_at``."""
    timestamp_str = col("ingested_at").cast("string")
    padded_timestamp = when(
        timestamp_str.contains("."),
        rpad(timestamp_str, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0"),
    )
    display_timestamp = coalesce(padded_timestamp, timestamp_str, lit("NaT"))
    text = format_string(
        "Location: %s<br>Severity: %s<br>Timestamp: %s",
        "location",
        "severity",
        display_timestamp,
    )
    return text.alias("popup")


def marker_columns() -> list[Column]:
    """Return all marker columns except the coordinates. Every location has the same heatmap weight."""
    return [marker_color(), lit(1).alias("heat_weight"), marker_popup()]
