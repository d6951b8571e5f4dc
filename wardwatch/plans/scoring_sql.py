"""DuckDB reference queries for batch scoring."""

from wardwatch.plans.shared_sql import DATED_CTES, tree_traversal_sql

_SCORED_CTES = f"RECURSIVE {DATED_CTES}, {tree_traversal_sql('dated', 'ingested_at')}"
_RUN_TIME = "(SELECT max(ingested_at) FROM health_events)"

SCORE_UNSCORED_EVENTS = f"""
    WITH {_SCORED_CTES}
    SELECT id, prediction AS is_anomaly FROM scored ANTI JOIN predictions USING (id)"""

SCORE_RECENT_EVENTS = f"""{SCORE_UNSCORED_EVENTS}
    WHERE ingested_at >= {_RUN_TIME} - INTERVAL 10 MINUTES"""

SCORE_SCHEDULED_WINDOWS = f"""
    WITH {_SCORED_CTES}
    SELECT id, prediction AS is_anomaly, run_id
    FROM scored JOIN scoring_runs ON ingested_at BETWEEN started_at - INTERVAL 10 MINUTES AND started_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY started_at, run_id) = 1"""

RESCORE_AND_MERGE_PREDICTIONS = f"""
    WITH {_SCORED_CTES}
    SELECT id, coalesce(prediction, old.is_anomaly) AS is_anomaly, old.is_anomaly AS previous_flag,
           CASE WHEN scored.id IS NULL THEN 'kept' WHEN old.id IS NULL THEN 'inserted'
                WHEN prediction = old.is_anomaly THEN 'unchanged' ELSE 'updated' END AS action
    FROM scored FULL JOIN predictions old USING (id)"""

RECENT_EVENTS_EXTRACT = f"""
    SELECT id, event_type, severity, details, location, ingested_at,
           CAST(year(ingested_at) AS INT) AS year, CAST(month(ingested_at) AS INT) AS month,
           CAST(day(ingested_at) AS INT) AS day, CAST(hour(ingested_at) AS INT) AS hour,
           ingested_at >= {_RUN_TIME} - INTERVAL 10 MINUTES AS in_lookback
    FROM health_events WHERE ingested_at >= {_RUN_TIME} - INTERVAL 24 HOURS"""
