"""DuckDB SQL for the expected live dashboard tables after all events are processed."""

from wardwatch.plans.dashboard_sql import LATEST_PER_LOCATION, REFRESH_DASHBOARD
from wardwatch.plans.maps_sql import EVENT_MAP_MARKERS
from wardwatch.plans.shared_sql import COLOR

STREAM_DASHBOARD_COUNTS = f"""
    SELECT panel, location, severity, event_type, event_count
    FROM ({REFRESH_DASHBOARD}) WHERE panel IN ('locations', 'severities', 'types')"""

STREAM_MAP_MARKERS = f"""
    SELECT location, lat, lon, id, severity, ingested_at, {COLOR} AS color, details
    FROM ({LATEST_PER_LOCATION}) JOIN location_coordinates USING (location)"""

STREAM_WINDOWED_SEVERITY_COUNTS = """
    SELECT date_trunc('hour', ingested_at) AS window_start, severity,
           date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
    FROM health_events WHERE ingested_at IS NOT NULL GROUP BY ALL"""

SERVE_LIVE_DASHBOARD = f"""
    SELECT page.*, popup FROM ({REFRESH_DASHBOARD}) page
    LEFT JOIN (SELECT 'map' AS panel, location, popup FROM ({EVENT_MAP_MARKERS})) USING (panel, location)"""
