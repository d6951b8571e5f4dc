"""DuckDB reference queries for the output of the scoring services after all input has been processed."""

from wardwatch.plans.shared_sql import DATED_CTES, tree_traversal_sql

_SCORED = f"RECURSIVE {DATED_CTES}, {tree_traversal_sql('dated', 'ingested_at')}"

SCORE_EVENT_STREAM = f"""
    WITH {_SCORED}
    SELECT id, prediction AS is_anomaly FROM scored"""

STREAM_SLIDING_ANOMALY_RATE = f"""
    WITH {_SCORED}
    SELECT time_bucket(INTERVAL 10 MINUTES, ingested_at) - to_minutes(back) AS window_start, event_type,
           count(*) AS event_count, count(*) FILTER (prediction = 1) AS anomaly_count, avg(prediction) AS anomaly_rate
    FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM scored) GROUP BY ALL"""

STREAM_ANOMALY_ALERTS = """
    SELECT id, event_type, severity, location, ingested_at, lat, lon
    FROM health_events JOIN predictions USING (id) LEFT JOIN location_coordinates USING (location)
    WHERE is_anomaly = 1"""
