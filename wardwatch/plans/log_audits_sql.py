"""DuckDB SQL queries for the log ordering and completeness audits."""

_RECORDS_CTE = (
    "records AS (SELECT DISTINCT partition_id, msg_offset, sent_at FROM topic_messages)"
)

OFFSET_GAP_AUDIT = f"""
    WITH {_RECORDS_CTE}
    SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
           last_missing - first_missing + 1 AS missing_count,
           lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
    FROM records WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
    QUALIFY missing_count > 0"""

EVENT_ID_GAPS = """
    SELECT lag(id) OVER in_order + 1 AS first_missing, id - 1 AS last_missing,
           last_missing - first_missing + 1 AS missing_count,
           lag(ingested_at) OVER in_order AS stored_before, ingested_at AS stored_after
    FROM health_events WINDOW in_order AS (ORDER BY id)
    QUALIFY missing_count > 0"""

LATE_RECORD_AUDIT = f"""
    WITH {_RECORDS_CTE},
    delays AS (
        SELECT partition_id,
               max(epoch_us(sent_at)) OVER (PARTITION BY partition_id ORDER BY msg_offset) - epoch_us(sent_at) AS micros
        FROM records)
    SELECT partition_id, allowed_seconds, count(*) AS records,
           count(*) FILTER (micros > CAST(allowed_seconds AS BIGINT) * 1000000) AS late_records,
           late_records / count(*) AS late_share
    FROM (SELECT *, unnest([0, 60, 600, 3600, 21600]) AS allowed_seconds FROM delays)
    GROUP BY partition_id, allowed_seconds"""

CONSUMER_GROUP_LAG = f"""
    WITH {_RECORDS_CTE},
    readers AS (
        SELECT group_name, unnest((SELECT list(DISTINCT partition_id) FROM records)) AS partition_id
        FROM (SELECT DISTINCT group_name FROM offset_commits)),
    grid AS (SELECT *, unnest((SELECT list(DISTINCT CAST(sent_at AS DATE)) FROM records)) AS day FROM readers),
    positions AS (
        SELECT grid.*, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
        FROM grid LEFT JOIN offset_commits c
            ON c.group_name = grid.group_name AND c.partition_id = grid.partition_id
            AND CAST(committed_at AS DATE) <= day
        GROUP BY ALL)
    SELECT positions.*, count(msg_offset) AS pending_records, min(sent_at) AS oldest_pending_at
    FROM positions LEFT JOIN records
        ON records.partition_id = positions.partition_id AND CAST(sent_at AS DATE) <= day
        AND msg_offset >= coalesce(next_offset, msg_offset)
    GROUP BY ALL"""
