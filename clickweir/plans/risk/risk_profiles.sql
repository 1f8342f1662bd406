-- uses: failure_pairs, blacklist_warnings, stored_clickstream
WITH alerted AS (
    SELECT user_id, count(*) FILTER (is_pair) AS fail_pairs,
           count(*) FILTER (NOT is_pair) AS blacklistings, min(ts) AS first_alert_ts
    FROM (
        SELECT user_id, second_ts AS ts, true AS is_pair FROM failure_pairs
        UNION ALL SELECT user_id, ts, false FROM blacklist_warnings
    )
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM stored_clickstream buy
           WHERE buy.user_id = alerted.user_id AND behavior = 'buy' AND ts >= first_alert_ts
          ) AS buys_after
FROM alerted
