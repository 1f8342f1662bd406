-- uses: clickstream_events
SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end
FROM clickstream_events
WHERE behavior = 'pv'
