"""DuckDB reference queries for the forecast and clustering columns that can be compared exactly."""

from wardwatch.plans.shared_sql import DATED_CTES

LAST_WEEK_COUNTS = f"""
    WITH {DATED_CTES},
    held_out AS (SELECT (SELECT max(day) FROM days) - CAST(back AS INT) AS day FROM range(7) AS week(back))
    SELECT place.location, held_out.day, count(*) FILTER (dated.day = held_out.day) AS actual_count,
           count(*) FILTER (dated.day = held_out.day - 7) AS week_before_count
    FROM held_out, location_coordinates place LEFT JOIN dated USING (location) GROUP BY ALL"""

LOCATION_PROFILES = """
    SELECT location, count(*) AS event_count,
           count(*) FILTER (event_type = 'hospital_admission') / event_count AS admission_share,
           count(*) FILTER (event_type = 'emergency_incident') / event_count AS emergency_share,
           count(*) FILTER (event_type = 'vaccination') / event_count AS vaccination_share,
           1 - admission_share - emergency_share - vaccination_share AS other_share
    FROM health_events WHERE location IS NOT NULL GROUP BY location HAVING event_count >= 20"""
