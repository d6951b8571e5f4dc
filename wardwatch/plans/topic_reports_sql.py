"""DuckDB SQL reference queries for the topic reports."""

from wardwatch.plans.shared_sql import DECODED_CTES, TOPIC_NAMES

ROUTED_TOPIC_COUNTS = f"""
    WITH {DECODED_CTES}
    SELECT topic, date_trunc('hour', sent_at) AS hour_start,
           count(*) FILTER (matched_on = 'EventType') AS by_type,
           count(*) FILTER (matched_on = 'Severity') AS by_severity,
           count(*) AS copies, count(reason) AS unstored_copies
    FROM copies GROUP BY ALL"""

QUARANTINE_SUMMARY = f"""
    WITH {DECODED_CTES},
    by_day AS (SELECT *, CAST(sent_at AS DATE) AS day, count(*) OVER (PARTITION BY day) AS of_day FROM records)
    SELECT day, reason, count(*) AS rejections, count(DISTINCT (partition_id, msg_offset)) AS records,
           count(DISTINCT (partition_id, msg_offset)) / max(of_day) AS record_share
    FROM rejections JOIN by_day USING (partition_id, msg_offset) GROUP BY ALL"""

INGEST_RECONCILIATION = f"""
    WITH {DECODED_CTES},
    delivered AS (
        SELECT partition_id, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS records
        FROM records GROUP BY ALL),
    found AS (
        SELECT partition_id, count(DISTINCT msg_offset) AS with_events, count(*) AS n, count(reason) AS bad
        FROM topic_events GROUP BY ALL),
    routed AS (SELECT partition_id, count(*) AS routed FROM copies GROUP BY ALL)
    SELECT partition_id, deliveries, records, records - coalesce(with_events, 0) AS eventless_records,
           coalesce(n, 0) AS events, coalesce(n - bad, 0) AS stored, coalesce(bad, 0) AS rejected,
           coalesce(routed, 0) AS routed_copies
    FROM delivered LEFT JOIN found USING (partition_id) LEFT JOIN routed USING (partition_id)"""

PAYLOAD_FIELD_PROFILE = f"""
    WITH {DECODED_CTES}
    SELECT key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
                ELSE 'number' END AS json_type,
           count(*) AS event_count, count(*) / (SELECT count(*) FROM topic_events) AS share,
           min(sent_at) AS first_seen, max(sent_at) AS last_seen,
           CAST(max(length(text)) FILTER (type = 'VARCHAR') AS INT) AS max_length
    FROM topic_events JOIN members USING (partition_id, msg_offset, pos)
    GROUP BY field_name, json_type"""

# All lags in ascending order, used to check the rank of the approximate quantiles.
EXACT_REPORTING_LAGS = f"""
    WITH {DECODED_CTES}
    SELECT event_type, list_sort(list((epoch_us(sent_at) - epoch_us(event_time)) / 1e6)) AS lags
    FROM topic_events WHERE type_is_string AND event_time IS NOT NULL GROUP BY ALL"""

MISSPELLED_ROUTES = f"""
    WITH {DECODED_CTES},
    spellings AS (
        SELECT sent_at, unnest(['EventType', 'Severity']) AS field_name, unnest([event_type, severity]) AS spelling
        FROM topic_events)
    SELECT field_name, spelling, translate(lower(trim(spelling, ' ')), ' -', '__') AS topic, count(*) AS event_count,
           min(sent_at) AS first_seen, max(sent_at) AS last_seen
    FROM spellings WHERE topic IN {TOPIC_NAMES} AND topic <> spelling GROUP BY ALL"""

REPORTING_COMPLETENESS = f"""
    WITH {DECODED_CTES},
    arrivals AS (
        SELECT CAST(event_time AS DATE) AS day, CAST(CAST(sent_at AS DATE) - day AS INT) AS days_late
        FROM storable WHERE event_time IS NOT NULL)
    SELECT DISTINCT day, days_late, count(*) OVER (PARTITION BY day, days_late) AS event_count,
           count(*) OVER (PARTITION BY day ORDER BY days_late) AS reported_so_far,
           reported_so_far / count(*) OVER (PARTITION BY day) AS reported_share
    FROM arrivals"""

NOWCAST_DAILY_COUNTS = f"""
    WITH {DECODED_CTES},
    span AS (SELECT CAST(min(sent_at) AS DATE) AS first_day, CAST(max(sent_at) AS DATE) AS last_day FROM records),
    reports AS (
        SELECT event_type, CAST(event_time AS DATE) AS event_day, CAST(last_day - event_day AS INT) AS age_days,
               greatest(CAST(sent_at AS DATE) - event_day, 0) AS delay
        FROM topic_events, span WHERE type_is_string AND CAST(event_time AS DATE) BETWEEN first_day AND last_day),
    factors AS (
        SELECT event_type, d, count(*) FILTER (delay <= d) / nullif(count(*) FILTER (delay < d), 0) AS factor
        FROM (SELECT *, unnest(range(1, age_days + 1)) AS d FROM reports) GROUP BY ALL),
    daily AS (SELECT event_type, event_day, age_days, count(*) AS reported_count FROM reports GROUP BY ALL)
    SELECT *, reported_count * coalesce(
        (SELECT product(factor) FROM factors WHERE event_type = daily.event_type AND d > age_days), 1) AS nowcast
    FROM daily"""
