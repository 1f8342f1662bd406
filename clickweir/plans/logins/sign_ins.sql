-- The attempts with an account and a time, numbered per account.
SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts), event_type IS NOT DISTINCT FROM 'fail' AS failed,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS attempt_no
FROM login_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
