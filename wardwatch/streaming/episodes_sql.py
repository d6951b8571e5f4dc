"""DuckDB SQL for the expected episodes and silences after all events are processed."""

STREAM_HIGH_SEVERITY_EPISODES = """
    WITH high AS (
        SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY location ORDER BY ingested_at)
                      + INTERVAL 30 MINUTES AS after_pause
        FROM health_events WHERE severity = 'high' AND location IS NOT NULL AND ingested_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY location ORDER BY ingested_at) AS episode
        FROM high)
    SELECT location, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS event_count,
           count(*) FILTER (event_type = 'emergency_incident') AS emergency_count
    FROM numbered GROUP BY location, episode"""

STREAM_SILENT_LOCATIONS = """
    SELECT location, ingested_at AS silent_since,
           lead(ingested_at) OVER (PARTITION BY location ORDER BY ingested_at) AS resumed_at
    FROM health_events JOIN location_coordinates USING (location) WHERE ingested_at IS NOT NULL
    QUALIFY coalesce(resumed_at, (SELECT max(ingested_at) FROM health_events)) > silent_since + INTERVAL 6 HOURS"""
