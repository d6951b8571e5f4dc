"""DuckDB SQL equivalents of the drift reports."""

from wardwatch.plans.shared_sql import (
    DATED_CTES,
    DECODED_CTES,
    USABLE_CTES,
    WEEK_START,
    unpivot_categories_sql,
    tree_traversal_sql,
)

_SKEW_BY_FEATURE = " UNION ALL ".join(
    [f"""
        SELECT '{name}' AS feature, count(*) AS event_count, count(*) - count({name}) AS null_count,
               count({name}) FILTER (
                   {name} NOT IN (SELECT {name} FROM training_events WHERE {name} IS NOT NULL)) AS unseen_count
        FROM dated""" for name in ("event_type", "location", "severity", "details")]
    + [f"""
        SELECT '{part}', count(*), 0, count(*) - count(*) FILTER ({part}(ingested_at)
            BETWEEN (SELECT min({part}(event_time)) FROM timed_history)
                AND (SELECT max({part}(event_time)) FROM timed_history))
        FROM dated""" for part in ("year", "month", "day", "hour")]
)

TRAIN_SERVE_SKEW = f"""
    WITH {DATED_CTES}, {USABLE_CTES}
    SELECT *, (null_count + unseen_count) / nullif(event_count, 0) AS skew_share FROM ({_SKEW_BY_FEATURE})"""

WEEKLY_FEATURE_DRIFT = f"""
    WITH {DATED_CTES},
    trained AS (
        SELECT feature, category, count(*) / (SELECT count(*) FROM training_events) AS share
        FROM {unpivot_categories_sql("training_events")} GROUP BY feature, category),
    served AS (
        SELECT feature, {WEEK_START} AS week_start, trained.category, count(*) AS n
        FROM {unpivot_categories_sql("dated")} LEFT JOIN trained USING (feature, category) GROUP BY ALL),
    weeks AS (SELECT feature, week_start, CAST(sum(n) AS BIGINT) AS event_count FROM served GROUP BY ALL),
    buckets AS (
        SELECT weeks.*, category FROM weeks JOIN trained USING (feature) UNION SELECT *, NULL FROM weeks),
    shares AS (
        SELECT b.*, greatest(n / event_count, 1e-6) AS p, greatest(share, 1e-6) AS q
        FROM buckets b
        LEFT JOIN trained t ON t.feature = b.feature AND t.category IS NOT DISTINCT FROM b.category
        LEFT JOIN served s
            ON s.feature = b.feature AND s.week_start = b.week_start AND s.category IS NOT DISTINCT FROM b.category)
    SELECT feature, week_start, event_count, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL"""

EVENT_TIME_PREDICTION_FLIPS = f"""
    WITH RECURSIVE {DECODED_CTES},
    timed AS (SELECT * FROM storable WHERE event_time IS NOT NULL),
    {tree_traversal_sql("timed", "sent_at", "arrived")}, {tree_traversal_sql("timed", "event_time", "happened")}
    SELECT arrived.event_type, count(*) AS event_count,
           count(*) FILTER (arrived.prediction = 1) AS flagged_by_arrival,
           count(*) FILTER (happened.prediction = 1) AS flagged_by_event_time,
           count(*) FILTER (arrived.prediction <> happened.prediction) AS flips
    FROM arrived JOIN happened USING (partition_id, msg_offset, pos) GROUP BY ALL"""

# Exact counterparts of the two approximate reports.
EXACT_DISTINCT_DETAILS = f"""
    WITH {DATED_CTES},
    described AS (SELECT event_type, details, {WEEK_START} AS week_start FROM dated WHERE details IS NOT NULL),
    weeks AS (
        SELECT event_type, week_start, count(*) AS event_count, count(DISTINCT details) AS distinct_in_week
        FROM described GROUP BY ALL)
    SELECT weeks.*, count(DISTINCT details) AS distinct_to_date
    FROM weeks JOIN described ON described.event_type = weeks.event_type AND described.week_start <= weeks.week_start
    GROUP BY ALL"""

EXACT_DETAILS_COUNTS = """
    SELECT severity, details, count(*) AS true_count,
           CAST(sum(count(*)) OVER (PARTITION BY severity) AS BIGINT) AS severity_rows
    FROM health_events WHERE details IS NOT NULL GROUP BY severity, details"""
