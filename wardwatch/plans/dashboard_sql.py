"""DuckDB SQL queries for the dashboard datasets."""

from wardwatch.plans.shared_sql import COLOR, NEWEST_FIRST, WEEK_START

LOCATION_COUNTS = """
    SELECT location, count(*) AS event_count, row_number() OVER (ORDER BY count(*) DESC, location) AS display_order
    FROM health_events WHERE location IS NOT NULL GROUP BY location"""

SEVERITY_BY_LOCATION = """
    SELECT location, severity, count(*) AS event_count FROM health_events WHERE location IS NOT NULL GROUP BY ALL"""

EVENT_TYPE_SHARE = """
    SELECT event_type, count(*) AS event_count, count(*) / (SELECT count(*) FROM health_events) AS share,
           row_number() OVER (ORDER BY count(*) DESC, event_type) AS display_order
    FROM health_events GROUP BY event_type"""

MOST_RECENT_EVENT = f"""
    SELECT id, event_type, severity, details, location, ingested_at
    FROM health_events ORDER BY {NEWEST_FIRST} LIMIT 1"""

LATEST_PER_LOCATION = f"""
    SELECT location,
           any_value(id ORDER BY {NEWEST_FIRST}) AS id,
           any_value(event_type ORDER BY {NEWEST_FIRST}) AS event_type,
           any_value(severity ORDER BY {NEWEST_FIRST}) AS severity,
           any_value(details ORDER BY {NEWEST_FIRST}) AS details,
           max(ingested_at) AS ingested_at
    FROM health_events WHERE location IS NOT NULL GROUP BY location"""

DASHBOARD_COUNT_CUBE = f"""
    SELECT CAST(grouping(week_start, location, event_type, severity) AS INT) AS rolled_up,
           week_start, location, event_type, severity, count(*) AS event_count
    FROM (SELECT *, {WEEK_START} AS week_start FROM health_events)
    GROUP BY CUBE (week_start, location, event_type, severity) HAVING count(*) > 0"""

REFRESH_DASHBOARD = f"""
    SELECT panel, location, event_type, severity, event_count, share, ingested_at, lat, lon, color FROM (
        SELECT 'locations' AS panel, location, event_count FROM ({LOCATION_COUNTS})
        UNION ALL BY NAME SELECT 'severities' AS panel, * FROM ({SEVERITY_BY_LOCATION})
        UNION ALL BY NAME SELECT 'types' AS panel, event_type, event_count FROM ({EVENT_TYPE_SHARE})
        UNION ALL BY NAME SELECT 'type_shares' AS panel, event_type, share FROM ({EVENT_TYPE_SHARE})
        UNION ALL BY NAME SELECT 'latest' AS panel, location, severity, ingested_at FROM ({MOST_RECENT_EVENT})
        UNION ALL BY NAME SELECT 'map' AS panel, location, severity, ingested_at, lat, lon, {COLOR} AS color
        FROM ({LATEST_PER_LOCATION}) JOIN location_coordinates USING (location))"""
