SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM behavior_events
