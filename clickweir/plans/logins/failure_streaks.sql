-- Walks each account's attempts one by one. A step first fires the timers that are due before its
-- attempt, of which only the first can alert. The last step has no attempt and fires the rest.
-- uses: sign_ins
WITH RECURSIVE steps AS (
    SELECT user_id, attempt_no, ts, failed FROM sign_ins
    UNION ALL
    SELECT user_id, max(attempt_no) + 1, 'infinity'::TIMESTAMP, false FROM sign_ins GROUP BY user_id
), walk (user_id, attempt_no, counter, since, timers, alert_ts, failures, first_fail_ts) AS (
    SELECT DISTINCT user_id, 0::BIGINT, 0::BIGINT, NULL::TIMESTAMP, []::TIMESTAMP[],
                    NULL::TIMESTAMP, 0::BIGINT, NULL::TIMESTAMP
    FROM sign_ins
    UNION ALL
    SELECT user_id, attempt_no, if(failed, kept + 1, 0), if(kept = 0, ts, since),
           if(failed AND kept > 0, list_append(waiting, ts + INTERVAL 2 SECOND), waiting),
           due, counter, since
    FROM (
        SELECT step.*, counter, since, if(timers[1] < ts, timers[1], NULL) AS due,
               [timer FOR timer IN timers IF timer >= ts] AS waiting,
               if(due IS NULL, counter, 0) AS kept
        FROM walk
        JOIN steps step ON step.user_id = walk.user_id AND step.attempt_no = walk.attempt_no + 1
    )
)
SELECT user_id, alert_ts, failures, first_fail_ts
FROM walk
WHERE alert_ts IS NOT NULL AND failures > 2
