"""DuckDB SQL queries for the daily curves and outbreak signals."""

from wardwatch.plans.shared_sql import DATED_CTES

DAILY_EVENT_CURVE = f"""
    WITH {DATED_CTES},
    grid AS (SELECT location, unnest((SELECT list(day) FROM days)) AS day FROM location_coordinates),
    so_far AS (
        SELECT grid.*, grid.day - dated.day AS age
        FROM grid LEFT JOIN dated ON dated.location = grid.location AND dated.day <= grid.day)
    SELECT location, day, count(*) FILTER (age = 0) AS event_count, count(age) AS running_total,
           count(*) FILTER (age < 7) / 7 AS average_7d,
           count(*) FILTER (age < 7) / nullif(count(*) FILTER (age BETWEEN 7 AND 13), 0) AS weekly_ratio
    FROM so_far GROUP BY ALL"""

OUTBREAK_SIGNALS = f"""
    WITH {DATED_CTES},
    daily AS (
        SELECT location, event_type, day, count(*) AS event_count FROM dated WHERE location IS NOT NULL GROUP BY ALL),
    earlier AS (SELECT location, event_type, day AS baseline_day, event_count AS n FROM daily)
    SELECT location, event_type, day, event_count,
           avg(coalesce(n, 0)) AS baseline_mean, stddev_samp(coalesce(n, 0)) AS baseline_sd
    FROM (SELECT *, day - unnest([3, 4, 5, 6, 7, 8, 9]) AS baseline_day FROM daily)
    LEFT JOIN earlier USING (location, event_type, baseline_day)
    WHERE event_count >= 3 AND day - 9 >= (SELECT min(day) FROM days)
    GROUP BY location, event_type, day, event_count
    HAVING event_count > baseline_mean + 3 * baseline_sd + 1e-9"""

SUSTAINED_RISE_ALARMS = f"""
    WITH RECURSIVE {DATED_CTES},
    calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM days),
    daily AS (SELECT location, day, count(*) AS n FROM dated GROUP BY ALL),
    sums AS (
        SELECT location, CAST(0 AS BIGINT) AS day_no, CAST(NULL AS DATE) AS day, CAST(0 AS BIGINT) AS event_count,
               count(*) / (SELECT count(*) FROM days) AS daily_mean, CAST(0 AS DOUBLE) AS excess
        FROM dated WHERE location IS NOT NULL GROUP BY location
        UNION ALL
        SELECT sums.location, calendar.day_no, calendar.day, coalesce(n, 0), daily_mean,
               greatest(if(excess > daily_mean + 5 + 1e-9, 0, excess) + coalesce(n, 0) - 1.25 * daily_mean, 0)
        FROM sums JOIN calendar ON calendar.day_no = sums.day_no + 1
        LEFT JOIN daily ON daily.location = sums.location AND daily.day = calendar.day)
    SELECT location, day, event_count, daily_mean, excess FROM sums WHERE excess > daily_mean + 5 + 1e-9"""

OUTBREAK_CLUSTERS = f"""
    WITH RECURSIVE {DATED_CTES},
    daily AS (
        SELECT location, day, radians(lat) AS y, radians(lon) AS x, count(*) AS high_count
        FROM dated JOIN location_coordinates USING (location) WHERE severity = 'high' GROUP BY ALL),
    hot AS (
        SELECT *, row_number() OVER (ORDER BY day, location) AS node FROM daily
        QUALIFY high_count >= 2
            AND high_count * (SELECT count(*) FROM days) > 2 * sum(high_count) OVER (PARTITION BY location)),
    links AS (
        SELECT a.node, b.node AS other FROM hot a JOIN hot b ON abs(a.day - b.day) <= 1
        WHERE 6371 * acos(least(1, sin(a.y) * sin(b.y) + cos(a.y) * cos(b.y) * cos(a.x - b.x))) <= 150),
    reached AS (
        SELECT node, other FROM links
        UNION
        SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other),
    roots AS (SELECT node, min(other) AS root FROM reached GROUP BY ALL)
    SELECT hot.location, hot.day, hot.high_count, origin.day AS origin_day, origin.location AS origin_location,
           count(*) OVER (PARTITION BY root) AS cluster_size
    FROM hot JOIN roots USING (node) JOIN hot origin ON origin.node = root"""
