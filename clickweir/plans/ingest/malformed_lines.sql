-- uses: parsed_clickstream, parsed_web_log, parsed_order_lines
SELECT *
FROM (
    SELECT 'behavior_lines' AS feed, seq, reason, line FROM parsed_clickstream
    UNION ALL SELECT 'access_lines', seq, reason, line FROM parsed_web_log
    UNION ALL SELECT 'order_file_lines', seq, reason, line FROM parsed_order_lines
)
WHERE reason IS NOT NULL
