"""DuckDB reference queries for the scoring audits."""

from wardwatch.plans.shared_sql import DATED_CTES

_SEEN_CTE = """
    seen AS (
        SELECT id, run_id, started_at, finished_at, status
        FROM health_events JOIN scoring_runs ON ingested_at BETWEEN started_at - INTERVAL 10 MINUTES AND started_at)"""

SCORING_COVERAGE_GAPS = f"""
    WITH {DATED_CTES}, {_SEEN_CTE}
    SELECT id, ingested_at,
           CASE WHEN id IN (SELECT id FROM seen) THEN 'failed_run'
                WHEN ingested_at <= (SELECT max(started_at) FROM scoring_runs) THEN 'between_runs'
                ELSE 'pending' END AS cause,
           started_at AS next_ok_start
    FROM dated ASOF LEFT JOIN (SELECT DISTINCT started_at FROM scoring_runs WHERE status = 'ok')
        ON ingested_at < started_at
    WHERE id NOT IN (SELECT id FROM seen WHERE status = 'ok')"""

SCORING_RUN_OVERLAPS = f"""
    WITH {_SEEN_CTE},
    repeats AS (
        SELECT DISTINCT later.id, later.run_id, true AS is_repeat
        FROM seen later JOIN seen earlier USING (id)
        WHERE earlier.status = 'ok' AND (earlier.started_at, earlier.run_id) < (later.started_at, later.run_id))
    SELECT run_id, scoring_runs.status, count(id) AS window_events, count(is_repeat) AS repeat_events,
           count(is_repeat) > 0 AS key_conflict
    FROM scoring_runs LEFT JOIN seen USING (run_id) LEFT JOIN repeats USING (id, run_id) GROUP BY ALL"""

DAILY_FLAG_DELAY = f"""
    WITH {DATED_CTES}, {_SEEN_CTE},
    flagged AS (
        SELECT id, first(finished_at ORDER BY started_at, finished_at) AS flagged_at
        FROM seen WHERE status = 'ok' AND finished_at IS NOT NULL GROUP BY id),
    waits AS (
        SELECT day, (epoch_us(flagged_at) - epoch_us(ingested_at)) / 1e6 AS wait
        FROM dated LEFT JOIN flagged USING (id))
    SELECT day, count(*) AS event_count, count(wait) AS seen_count,
           avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
    FROM waits GROUP BY day"""

PREDICTION_COMPLETENESS = """
    SELECT CAST(ingested_at AS DATE) AS day,
           CASE WHEN health_events.id IS NULL THEN 'orphan' WHEN predictions.id IS NULL THEN 'unscored'
                WHEN is_anomaly = 1 THEN 'flagged' WHEN is_anomaly = 0 THEN 'normal' ELSE 'bad_flag' END AS state,
           count(*) AS id_count, min(id) AS min_id, max(id) AS max_id
    FROM health_events FULL JOIN predictions USING (id) GROUP BY ALL"""
