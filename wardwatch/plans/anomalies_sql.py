"""DuckDB SQL equivalents of the anomaly reports."""

from wardwatch.plans.shared_sql import DATED_CTES, NEWEST_FIRST, tree_traversal_sql

ANOMALY_RATE_REPORT = """
    SELECT location, severity, count(*) AS event_count, count(*) FILTER (is_anomaly IN (0, 1)) AS scored_count,
           count(*) FILTER (is_anomaly = 1) AS anomaly_count, anomaly_count / nullif(scored_count, 0) AS anomaly_rate
    FROM health_events LEFT JOIN predictions USING (id) GROUP BY location, severity"""

LATEST_ANOMALIES_PER_LOCATION = f"""
    SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY {NEWEST_FIRST}) AS INT) AS recency,
           id, event_type, severity, details, ingested_at
    FROM health_events JOIN predictions USING (id) WHERE is_anomaly = 1 AND location IS NOT NULL
    QUALIFY recency <= 10"""

EXPLAIN_FLAGGED_EVENTS = f"""
    WITH RECURSIVE {DATED_CTES}, {tree_traversal_sql("dated", "ingested_at")}
    SELECT id, node_no, anomaly_share, CAST(len(moves) AS INT) AS depth,
           coalesce(array_to_string(moves, '>'), '') AS path
    FROM scored WHERE prediction = 1"""

ANOMALY_PATTERNS = """
    WITH scored AS (SELECT * FROM health_events JOIN predictions USING (id) WHERE is_anomaly IN (0, 1)),
    patterns AS (
        SELECT event_type, severity, location, details,
               count(*) AS scored_count, count(*) FILTER (is_anomaly = 1) AS anomaly_count,
               (SELECT count(*) FROM scored) AS all_scored, (SELECT sum(is_anomaly) FROM scored) AS all_flagged
        FROM scored GROUP BY CUBE (event_type, severity, location, details)
        HAVING nullif(list_count([event_type, severity, location, details]), 0)
            = 4 - bit_count(grouping(event_type, severity, location, details)))
    SELECT event_type, severity, location, details, scored_count, anomaly_count,
           anomaly_count / scored_count / (all_flagged / all_scored) AS lift
    FROM patterns
    WHERE anomaly_count >= 5 AND anomaly_count * 200 >= all_flagged
        AND anomaly_count * all_scored >= 2 * scored_count * all_flagged"""
