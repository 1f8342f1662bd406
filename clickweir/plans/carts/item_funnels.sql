-- uses: stored_clickstream
WITH steps AS (
    SELECT DISTINCT user_id, item_id, behavior, ts FROM stored_clickstream
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT seen.item_id, count(DISTINCT seen.user_id) AS viewers,
       count(DISTINCT cart.user_id) AS carters,
       count(DISTINCT buy.user_id) AS buyers
FROM (SELECT * FROM steps WHERE behavior = 'pv') seen
LEFT JOIN (SELECT * FROM steps WHERE behavior = 'cart') cart
    ON cart.user_id = seen.user_id AND cart.item_id = seen.item_id
    AND cart.ts >= seen.ts AND cart.ts < seen.ts + INTERVAL 24 HOUR
LEFT JOIN (SELECT * FROM steps WHERE behavior = 'buy') buy
    ON buy.user_id = seen.user_id AND buy.item_id = seen.item_id
    AND buy.ts >= cart.ts AND buy.ts < seen.ts + INTERVAL 24 HOUR
GROUP BY ALL
