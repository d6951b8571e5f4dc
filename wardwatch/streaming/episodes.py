"""Streaming services that track each location's event sessions (episodes) and inactivity gaps (silences).

A late row can extend any earlier session or merge two, so no session is ever final. Sessions are therefore
stored in a table, and each batch rewrites only those that it affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lag, lead, lit
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.functions.times import timestamp_literal
from wardwatch.operators.intervals import merge_spans, aggregate_bucket_spans
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.schemas import HEALTH_EVENTS, LOCATION_COORDINATES, TableSchema
from wardwatch.session import cached
from wardwatch.sources.tables import KeyedTable
from wardwatch.streaming.service import await_all, start

EPISODE_GAP_SECONDS = 30 * 60
SILENCE_SECONDS = 6 * 60 * 60

_SPAN_DDL = "location string, first_at timestamp_ntz, last_at timestamp_ntz"
_SPAN_KEY = ("location", "first_at", "last_at")

EPISODES = TableSchema(
    "episodes", f"{_SPAN_DDL}, event_count bigint, emergency_count bigint", _SPAN_KEY
)
# Holds each location's long gaps, the interval before its first event, and the open gap after its last one. Events
# from unknown locations are grouped under a null location: they only advance the latest event time.
SILENCES = TableSchema(
    "silences",
    "location string, silent_since timestamp_ntz, resumed_at timestamp_ntz",
    key=("location", "silent_since", "resumed_at"),
)

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def start_episodes(deployment: Deployment) -> StreamingQuery:
    """Sessionize each location's high-severity events into episodes with gaps of at most 30 minutes."""
    episodes = deployment.keyed_table(EPISODES)

    def process_batch(events: DataFrame, batch: str) -> None:
        count_exprs = [
            expr("count(*) AS event_count"),
            expr("count_if(event_type = 'emergency_incident') AS emergency_count"),
        ]
        spans = aggregate_bucket_spans(
            events, "location", "ingested_at", EPISODE_GAP_SECONDS, *count_exprs
        )
        _merge_spans_into(
            episodes,
            spans,
            EPISODE_GAP_SECONDS,
            batch,
            summed=["event_count", "emergency_count"],
        )

    events = (
        deployment.stream(HEALTH_EVENTS)
        .filter(
            "severity = 'high' AND location IS NOT NULL AND ingested_at IS NOT NULL"
        )
        .select("location", "ingested_at", "event_type")
    )
    return start(deployment, EPISODES.name, events, process_batch)


def start_silences(deployment: Deployment) -> StreamingQuery:
    """Maintain a table of gaps longer than six hours at known locations, including those still open."""
    silences = deployment.keyed_table(SILENCES)

    def process_batch(events: DataFrame, batch: str) -> None:
        known_locations = deployment.places().selectExpr(
            "location", "location AS place"
        )
        joined_df = skew_safe_left_join(
            events, known_locations, ["location"], spread_by="id"
        ).selectExpr("place AS location", "ingested_at")
        with cached(
            aggregate_bucket_spans(
                joined_df, "location", "ingested_at", SILENCE_SECONDS
            )
        ) as spans:
            _split_silences(silences, spans, batch)

    events = deployment.stream(HEALTH_EVENTS, "id", "location", "ingested_at").filter(
        "ingested_at IS NOT NULL"
    )
    return start(deployment, SILENCES.name, events, process_batch)


def get_current_silences(deployment: Deployment) -> DataFrame:
    """Return closed silences at known locations, plus open ones that exceed the threshold as of the latest event."""
    silences = deployment.keyed_table(SILENCES).read()
    latest_event_at = (
        silences.filter("resumed_at IS NULL").agg(F.max("silent_since")).scalar()
    )
    is_overdue = latest_event_at > expr(
        f"silent_since + INTERVAL {SILENCE_SECONDS} SECONDS"
    )
    candidate_silences = silences.filter(
        f"location IS NOT NULL AND silent_since > {_MIN_TIMESTAMP}"
    )
    return candidate_silences.filter(isnotnull("resumed_at") | is_overdue)


def _merge_spans_into(
    table: KeyedTable,
    spans: DataFrame,
    gap_seconds: int,
    batch: str,
    summed: Sequence[str] = (),
) -> None:
    """Merge new spans with stored spans within ``gap_seconds`` of them, and replace those that change."""
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    if table.is_new():
        table.upsert(merge_spans(spans, "location", gap_seconds, sum_exprs), batch)
        return
    with cached(spans):
        batch_start, batch_end = spans.agg(F.min("first_at"), F.max("last_at")).first()
        if batch_start is None:
            return
        gap = expr(f"INTERVAL {gap_seconds} SECONDS")
        is_within_gap = (col("last_at") >= timestamp_literal(batch_start) - gap) & (
            col("first_at") <= timestamp_literal(batch_end) + gap
        )
        stored_spans = table.read().filter(is_within_gap)
        _write_diff(
            table,
            stored_spans,
            merge_spans(
                spans.unionByName(stored_spans), "location", gap_seconds, sum_exprs
            ),
            batch,
        )


def _split_silences(silences: KeyedTable, spans: DataFrame, batch: str) -> None:
    """Subtract new activity spans from the silences. Silences only shrink, so only overlapping or open ones are read."""
    sentinel_spans = spans.selectExpr(
        "location", f"{_MIN_TIMESTAMP} first_at", f"{_MIN_TIMESTAMP} last_at"
    )
    active_spans = spans.union(sentinel_spans.distinct())
    if silences.is_new():
        silences.upsert(_silences_after(active_spans), batch)
        return
    batch_start, batch_end = spans.agg(F.min("first_at"), F.max("last_at")).first()
    if batch_start is None:
        return
    overlaps_batch = (col("resumed_at") > timestamp_literal(batch_start)) & (
        col("silent_since") < timestamp_literal(batch_end)
    )
    with cached(
        silences.read().filter(overlaps_batch | isnull("resumed_at"))
    ) as stored_silences:
        # All time outside these silences can be treated as active.
        previous_end = lag("resumed_at").over(
            Window.partitionBy("location").orderBy("silent_since")
        )
        inferred_spans = stored_silences.select(
            "location", coalesce(previous_end, expr(_MIN_TIMESTAMP)), "silent_since"
        )
        _write_diff(
            silences,
            stored_silences,
            _silences_after(active_spans.union(inferred_spans)),
            batch,
        )


def _silences_after(spans: DataFrame) -> DataFrame:
    resumed_at = lead("first_at").over(
        Window.partitionBy("location").orderBy("first_at")
    )
    sessions = merge_spans(spans, "location", SILENCE_SECONDS, [])
    return sessions.select(
        "location", col("last_at").alias("silent_since"), resumed_at.alias("resumed_at")
    )


def _write_diff(
    table: KeyedTable, old_df: DataFrame, new_df: DataFrame, batch: str
) -> None:
    """Replace the stored rows in ``old_df`` with ``new_df``, writing only changed rows and tombstones."""
    key = table.schema.key
    upserts = new_df.subtract(old_df).withColumn("is_removed", lit(False))
    tombstones = (
        old_df.select(*key)
        .subtract(new_df.select(*key))
        .withColumn("is_removed", lit(True))
    )
    table.upsert(upserts.unionByName(tombstones, allowMissingColumns=True), batch)


def stream_high_severity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's high-severity events into episodes as they arrive."""
    deployment = Deployment.scratch(spark, data_dir, HEALTH_EVENTS)
    await_all(start_episodes(deployment))
    return deployment.keyed_table(EPISODES).read()


def stream_silent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known locations that stop reporting, whose markers would otherwise go stale unnoticed."""
    deployment = Deployment.scratch(
        spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES
    )
    await_all(start_silences(deployment))
    return get_current_silences(deployment)
