"""DuckDB SQL equivalents of the batch ingest queries."""

from wardwatch.plans.shared_sql import DECODED_CTES

PARSE_MESSAGE_EVENTS = f"""
    WITH {DECODED_CTES}
    SELECT partition_id, msg_offset, pos, event_type, severity, details, location, has_nested, event_time, sent_at
    FROM topic_events"""

QUARANTINE_REJECTED_INPUT = f"""
    WITH {DECODED_CTES}
    SELECT partition_id, msg_offset, pos, reason, sent_at, octet_length(payload) AS payload_bytes
    FROM rejections JOIN records USING (partition_id, msg_offset)"""

RECOVER_ABORTED_LIST_EVENTS = f"""
    WITH {DECODED_CTES}
    SELECT partition_id, msg_offset, pos, event_type, severity, details, location FROM accepted WHERE is_lost"""

RESUME_INGEST_FROM_COMMITS = f"""
    WITH {DECODED_CTES},
    starts AS (
        SELECT partition_id, next_offset FROM offset_commits WHERE group_name = 'health_events_consumer_group'
        QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY committed_at DESC, next_offset DESC) = 1)
    SELECT partition_id, msg_offset, pos, event_type, severity, details, location
    FROM storable LEFT JOIN starts USING (partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset"""

BACKFILL_EVENTS_TABLE = f"""
    WITH {DECODED_CTES}
    SELECT (SELECT coalesce(max(id), 0) FROM health_events)
               + row_number() OVER (ORDER BY sent_at, partition_id, msg_offset, pos) AS id,
           partition_id, msg_offset, pos, event_type, severity, details, location, sent_at AS ingested_at
    FROM storable"""

# Omits the JSON of the routed copies, because the same value can be serialized in many ways.
ROUTED_COPIES = f"WITH {DECODED_CTES} SELECT partition_id, msg_offset, pos, matched_on, topic FROM copies"
