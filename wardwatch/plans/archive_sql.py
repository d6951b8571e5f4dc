"""DuckDB SQL equivalent of the archive summary."""

ARCHIVE_EVENTS_BY_DAY = """
    SELECT CAST(ingested_at AS DATE) AS day, count(*) AS event_count, min(id) AS min_id, max(id) AS max_id,
           count(*) FILTER (is_anomaly = 1) AS anomaly_count, count(*) - count(details) AS null_details,
           CAST(coalesce(sum(length(details)), 0) AS BIGINT) AS details_chars
    FROM health_events LEFT JOIN predictions USING (id) GROUP BY ALL"""
