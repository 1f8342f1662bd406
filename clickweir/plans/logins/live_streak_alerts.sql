-- Walks each account's attempts as they arrived. A step first fires the timers that the latest time
-- of any account has passed. The last step has no attempt and fires the rest.
-- uses: sign_ins
WITH RECURSIVE steps AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS step_no, seq, ts,
           failed, max(ts) OVER (ORDER BY seq) AS clock
    FROM sign_ins
    UNION ALL
    SELECT user_id, count(*) + 1, NULL, NULL, false, 'infinity'::TIMESTAMP
    FROM sign_ins
    GROUP BY user_id
), walk (user_id, step_no, counter, own_seq, timers, last_seq, alert_ts, failures) AS (
    SELECT DISTINCT user_id, 0::BIGINT, 0::BIGINT, NULL::BIGINT, []::TIMESTAMP[],
                    NULL::BIGINT, NULL::TIMESTAMP, 0::BIGINT
    FROM sign_ins
    UNION ALL
    SELECT user_id, step_no, if(failed, kept + 1, 0), seq,
           if(failed AND kept > 0, list_append(waiting, ts + INTERVAL 2 SECOND), waiting),
           own_seq, due, counter
    FROM (
        SELECT step.*, counter, own_seq, if(list_min(timers) < clock, list_min(timers), NULL) AS due,
               [timer FOR timer IN timers IF timer >= clock] AS waiting,
               if(due IS NULL, counter, 0) AS kept
        FROM walk
        JOIN steps step ON step.user_id = walk.user_id AND step.step_no = walk.step_no + 1
    )
)
SELECT user_id, last_seq, alert_ts, failures, '短时间内连续登录失败报警' AS msg
FROM walk
WHERE alert_ts IS NOT NULL AND failures > 2
