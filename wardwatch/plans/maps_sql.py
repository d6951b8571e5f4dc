"""DuckDB SQL queries for the map datasets."""

from wardwatch.plans.shared_sql import COLOR, DATED_CTES, NEWEST_FIRST, WEEK_START

EVENT_MAP_MARKERS = f"""
    SELECT location, lat, lon, severity, ingested_at, {COLOR} AS color, 1 AS heat_weight,
           concat('Location: ', location, '<br>Severity: ', severity, '<br>Timestamp: ',
                  coalesce(replace(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'NaT')) AS popup
    FROM health_events JOIN location_coordinates USING (location)
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY {NEWEST_FIRST}) = 1"""

DAILY_MAP_HISTORY = f"""
    WITH {DATED_CTES}
    SELECT days.day, location, id, severity, {COLOR} AS color, CAST(days.day - dated.day AS INT) AS age_days, lat, lon
    FROM dated JOIN location_coordinates USING (location) JOIN days ON dated.day <= days.day
    QUALIFY row_number() OVER (PARTITION BY days.day, location ORDER BY {NEWEST_FIRST}) = 1"""

HEAT_GRID_CELLS = f"""
    WITH {DATED_CTES}
    SELECT cell_degrees, {WEEK_START} AS week_start,
           CAST(floor(lat / cell_degrees) AS INT) AS cell_y, CAST(floor(lon / cell_degrees) AS INT) AS cell_x,
           count(*) AS event_count, count(*) FILTER (severity = 'high') AS high_count,
           count(DISTINCT location) AS location_count
    FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM dated JOIN location_coordinates USING (location))
    GROUP BY ALL"""

# DuckDB computes edit distance on bytes, so each pair of names is first re-encoded with one byte per character.
UNMAPPED_LOCATIONS = """
    WITH unknown AS (
        SELECT location, count(*) AS event_count, regexp_extract_all(lower(trim(location, ' ')), '(?s).') AS given
        FROM health_events ANTI JOIN location_coordinates USING (location)
        WHERE location IS NOT NULL GROUP BY location),
    known AS (
        SELECT location AS suggestion, regexp_extract_all(lower(trim(location, ' ')), '(?s).') AS meant
        FROM location_coordinates),
    distances AS (
        SELECT location, suggestion, CAST(levenshtein(
            coalesce(array_to_string([chr(1 + coalesce(list_position(meant, c), 0)) FOR c IN given], ''), ''),
            coalesce(array_to_string([chr(1 + list_position(meant, c)) FOR c IN meant], ''), '')
        ) AS INT) AS edit_distance
        FROM unknown JOIN known ON abs(len(given) - len(meant)) <= 2)
    SELECT location, event_count, suggestion, edit_distance
    FROM unknown LEFT JOIN (SELECT * FROM distances WHERE edit_distance <= 2) USING (location)
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY edit_distance, suggestion) = 1"""
