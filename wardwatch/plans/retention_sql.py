"""DuckDB reference query for the retained and expired counts after an expiry."""

from wardwatch.plans.shared_sql import NEWEST_FIRST

EXPIRE_OLD_EVENTS = f"""
    WITH judged AS (
        SELECT *, coalesce(CAST(max(ingested_at) OVER () AS DATE) - CAST(ingested_at AS DATE) > 30, false) AND (
            location IS NULL OR row_number() OVER (PARTITION BY location ORDER BY {NEWEST_FIRST}) > 1) AS expires
        FROM health_events LEFT JOIN predictions USING (id))
    SELECT location, event_type, severity,
           count(*) FILTER (NOT expires) AS kept_events, count(*) FILTER (expires) AS expired_events,
           count(*) FILTER (NOT expires AND is_anomaly = 1) AS kept_anomalies,
           count(*) FILTER (expires AND is_anomaly = 1) AS expired_anomalies,
           min(ingested_at) FILTER (NOT expires) AS oldest_kept_at
    FROM judged GROUP BY ALL"""
