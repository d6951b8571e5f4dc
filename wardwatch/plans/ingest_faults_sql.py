"""DuckDB SQL equivalents of the ingest fault reports."""

INGEST_OUTAGES = """
    WITH pauses AS (
        SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stopped_at, ingested_at AS resumed_at
        FROM health_events QUALIFY resumed_at > stopped_at + INTERVAL 30 MINUTES)
    SELECT stopped_at, resumed_at, (epoch_us(resumed_at) - epoch_us(stopped_at)) / 1e6 AS pause_seconds,
           count(*) AS catch_up_events
    FROM pauses JOIN health_events
        ON ingested_at >= resumed_at AND ingested_at < date_trunc('minute', resumed_at) + INTERVAL 10 MINUTES
    GROUP BY ALL"""

COMMIT_REWINDS = """
    SELECT *, max(next_offset) OVER (PARTITION BY group_name, partition_id ORDER BY committed_at) AS reached_offset,
           reached_offset - next_offset AS rewound_by
    FROM (SELECT group_name, partition_id, committed_at, max(next_offset) AS next_offset
          FROM offset_commits GROUP BY ALL)
    QUALIFY rewound_by > 0"""

RESENT_PAYLOADS = """
    SELECT sha256(payload) AS payload_sha256, octet_length(payload) AS payload_bytes,
           count(DISTINCT (partition_id, msg_offset)) AS records,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM topic_messages WHERE payload IS NOT NULL GROUP BY payload HAVING records > 1"""

DOUBLE_STORED_EVENTS = """
    SELECT event_type, severity, details, location, ingested_at,
           count(*) AS copies, min(id) AS first_id, max(id) AS last_id
    FROM health_events WHERE ingested_at IS NOT NULL GROUP BY ALL HAVING copies > 1"""
