-- uses: stored_clickstream
WITH marked AS (
    SELECT *,
           ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM stored_clickstream
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM marked
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS distinct_items
FROM numbered
GROUP BY user_id, visit
