SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM marketing_events WHERE ts IS NOT NULL
