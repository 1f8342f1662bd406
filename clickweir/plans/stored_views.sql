-- uses: stored_clickstream
SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, ts::DATE AS day
FROM stored_clickstream
WHERE behavior = 'pv' AND ts IS NOT NULL
