"""DuckDB SQL reference queries for training data preparation."""

from wardwatch.plans.shared_sql import (
    DATED_CTES,
    unpivot_categories_sql,
    strict_timestamp_sql,
)

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 6)
_SPLIT_LINES_CTES = f"""
    matched AS (
        SELECT file_name, line_no, regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AS has_fields,
               regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f']) AS found
        FROM training_lines
        WHERE line_text NOT IN ('', 'EventType,Timestamp,Location,Severity,Details,Is_Anomaly')),
    lines AS (
        SELECT *, [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
                   FOR field IN [found.a, found.b, found.c, found.d, found.e, found.f]] AS fields
        FROM matched)"""

LOAD_TRAINING_CSV = f"""
    WITH {_SPLIT_LINES_CTES},
    typed AS (
        SELECT *, {strict_timestamp_sql("fields[2]")} AS event_time,
               CASE fields[6] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS is_anomaly
        FROM lines)
    SELECT file_name, line_no,
           CASE WHEN NOT has_fields THEN 'bad_fields' WHEN event_time IS NULL THEN 'bad_timestamp'
                WHEN is_anomaly IS NULL THEN 'bad_label' ELSE 'ok' END AS status,
           fields[1] AS event_type, event_time, fields[3] AS location, fields[4] AS severity,
           fields[5] AS details, is_anomaly
    FROM typed"""

INFER_CSV_COLUMN_TYPES = rf"""
    WITH {_SPLIT_LINES_CTES},
    header AS (
        SELECT unnest(['EventType', 'Timestamp', 'Location', 'Severity', 'Details', 'Is_Anomaly']) AS column_name,
               unnest(range(6)) AS place),
    counts AS (
        SELECT column_name, count(line_no) - count(value) AS null_count, count(value) AS filled,
               count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) AS integer_count,
               count(*) FILTER (regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS decimal_count,
               count({strict_timestamp_sql("value")}) AS timestamp_count, count(DISTINCT value) AS distinct_values
        FROM header LEFT JOIN (
            SELECT line_no, unnest(fields) AS value, unnest(range(6)) AS place FROM lines WHERE has_fields
        ) USING (place)
        GROUP BY ALL)
    SELECT column_name,
           CASE filled WHEN 0 THEN 'string' WHEN integer_count THEN 'integer'
                WHEN integer_count + decimal_count THEN 'decimal' WHEN timestamp_count THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           null_count, integer_count, decimal_count, timestamp_count,
           filled - integer_count - decimal_count - timestamp_count AS text_count,
           distinct_values, distinct_values <= 127 AS fits_bins
    FROM counts"""

CATEGORY_VOCABULARY = f"""
    SELECT feature, category, count(*) AS row_count,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS category_index
    FROM {unpivot_categories_sql("training_events")} WHERE category IS NOT NULL GROUP BY feature, category"""

EVENT_FEATURE_VECTORS = f"""
    WITH {DATED_CTES},
    vocabulary AS ({CATEGORY_VOCABULARY}),
    indexed AS (
        SELECT id, ingested_at, feature, coalesce(category_index, size, 0) AS number
        FROM {unpivot_categories_sql("dated")}
        LEFT JOIN vocabulary USING (feature, category)
        LEFT JOIN (SELECT feature, count(*) AS size FROM vocabulary GROUP BY ALL) USING (feature))
    SELECT id, max(number) FILTER (feature = 'event_type') AS event_type_index,
           max(number) FILTER (feature = 'location') AS location_index,
           max(number) FILTER (feature = 'severity') AS severity_index,
           max(number) FILTER (feature = 'details') AS details_index,
           CAST(year(ingested_at) AS INT) AS year, CAST(month(ingested_at) AS INT) AS month,
           CAST(day(ingested_at) AS INT) AS day, CAST(hour(ingested_at) AS INT) AS hour
    FROM indexed GROUP BY id, ingested_at"""
