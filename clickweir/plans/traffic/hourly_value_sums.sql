SELECT date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS cnt, sum(value) AS value_sum
FROM events
WHERE ts IS NOT NULL
GROUP BY window_start, event_type
