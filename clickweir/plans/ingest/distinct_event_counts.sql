-- uses: clickstream_events
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, behavior, count(*) AS cnt
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM clickstream_events)
GROUP BY ALL
