-- Spreads the smallest account id along shared addresses until nothing changes.
WITH RECURSIVE failures AS (
    SELECT DISTINCT user_id, ip FROM login_events
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
), labels (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM failures
    UNION ALL
    SELECT failures.user_id, min(offered.ring_id)
    FROM (
        SELECT ip, min(ring_id) AS ring_id FROM labels JOIN failures USING (user_id) GROUP BY ip
    ) offered
    JOIN failures USING (ip)
    JOIN recurring.labels held ON held.user_id = failures.user_id
    WHERE offered.ring_id < held.ring_id
    GROUP BY failures.user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
    FROM labels JOIN failures USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_ips
FROM labels JOIN rings USING (ring_id)
WHERE ring_users > 1
