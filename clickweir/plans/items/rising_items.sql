-- uses: stored_views
WITH counts AS (
    SELECT window_end, item_id, count(*) AS cnt
    FROM stored_views
    WHERE item_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(prev.cnt, 0) AS prev_cnt, this.cnt - prev_cnt AS gain
    FROM counts this
    LEFT JOIN counts prev
        ON prev.item_id = this.item_id AND prev.window_end = this.window_end - INTERVAL 1 HOUR
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INTEGER AS rank,
       item_id, cnt, prev_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
