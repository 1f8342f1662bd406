-- uses: stored_clickstream
SELECT DISTINCT user_id, item_id, ts AS cart_ts, ts + INTERVAL 1 HOUR AS deadline
FROM stored_clickstream cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  AND NOT EXISTS (
      SELECT * FROM stored_clickstream buy
      WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.ts >= cart.ts AND buy.ts < cart.ts + INTERVAL 1 HOUR
  )
