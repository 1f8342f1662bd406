-- uses: sign_ins
WITH breaks AS (
    SELECT *, attempt_no - 1 - lag(attempt_no, 1, 0) OVER (PARTITION BY user_id ORDER BY attempt_no)
                  AS failures,
           row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY attempt_no) AS from_ip
    FROM sign_ins
    WHERE NOT failed
)
SELECT success.seq, success.user_id, success.ts, success.ip, failures, opener.ts AS first_fail_ts,
       if(success.ip IS NULL, NULL, from_ip = 1) AS new_ip
FROM breaks success
JOIN sign_ins opener
    ON opener.user_id = success.user_id AND opener.attempt_no = success.attempt_no - failures
WHERE success.event_type = 'success' AND failures >= 3
