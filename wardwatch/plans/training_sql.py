"""DuckDB SQL reference queries for validating any fitted model."""

from wardwatch.plans.shared_sql import USABLE_CTES

USABLE_ROWS_BY_LABEL = f"WITH {USABLE_CTES} SELECT is_anomaly, count(*) AS row_count FROM usable GROUP BY ALL"

USABLE_ROWS_BY_QUARTER = f"""
    WITH {USABLE_CTES}
    SELECT CAST(date_trunc('quarter', event_time) AS DATE) AS quarter_start, count(*) AS row_count,
           count(*) FILTER (is_anomaly = 1) AS anomalies
    FROM usable GROUP BY ALL"""

# Stored events whose (event_type, severity, details) group has at least 20 labelled rows and 90% label agreement.
SETTLED_LABELS = f"""
    WITH {USABLE_CTES},
    kinds AS (
        SELECT event_type, severity, details, mode(is_anomaly) AS label FROM usable GROUP BY ALL
        HAVING count(*) >= 20 AND 10 * greatest(sum(is_anomaly), sum(1 - is_anomaly)) >= 9 * count(*))
    SELECT id, label FROM health_events JOIN kinds USING (event_type, severity, details)"""
