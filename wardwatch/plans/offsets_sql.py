"""DuckDB SQL query for consumer offset positions."""

RESET_EXPIRED_OFFSETS = """
    WITH ends AS (
        SELECT partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest FROM topic_messages GROUP BY ALL),
    last_commits AS (
        SELECT group_name, partition_id, next_offset AS committed_offset FROM offset_commits
        QUALIFY row_number() OVER (
            PARTITION BY group_name, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1),
    positions AS (
        SELECT *, CASE WHEN committed_offset IS NULL THEN 'no_commit' WHEN committed_offset < lowest THEN 'expired'
                       WHEN committed_offset - 1 > highest THEN 'ahead' ELSE 'valid' END AS state,
               if(state = 'valid', committed_offset, lowest) AS start_offset
        FROM ends CROSS JOIN (SELECT DISTINCT group_name FROM offset_commits)
        LEFT JOIN last_commits USING (group_name, partition_id)),
    counted AS (
        SELECT positions.*, count(DISTINCT msg_offset) FILTER (msg_offset >= start_offset) AS pending_records
        FROM positions JOIN topic_messages USING (partition_id) GROUP BY ALL)
    SELECT group_name, partition_id, state, committed_offset, start_offset,
           if(state = 'expired', start_offset - committed_offset, 0) AS expired_offsets,
           highest - start_offset + 1 - pending_records AS gap_offsets, pending_records
    FROM counted"""
