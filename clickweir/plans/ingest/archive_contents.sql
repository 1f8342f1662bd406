SELECT topic, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(coalesce(strlen(line), 0))::BIGINT AS line_bytes
FROM (
    SELECT 'behavior_lines' AS topic, * FROM behavior_lines
    UNION ALL SELECT 'access_lines', * FROM access_lines
)
GROUP BY ALL
