-- uses: stored_views
WITH neighbours AS (
    SELECT item_id, ts, lead(item_id) OVER visit AS next_item_id, lead(ts) OVER visit AS next_ts
    FROM stored_views
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY ts, item_id)
)
SELECT item_id, next_item_id, count(*) AS cnt
FROM neighbours
WHERE next_item_id <> item_id AND next_ts <= ts + INTERVAL 30 MINUTE
GROUP BY ALL
