-- uses: stored_views
WITH counts AS (
    SELECT window_end, category_id, item_id, count(*) AS cnt
    FROM stored_views
    WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, category_id,
       row_number() OVER (category ORDER BY cnt DESC, item_id)::INTEGER AS rank,
       item_id, cnt, (sum(cnt) OVER category)::BIGINT AS category_pv
FROM counts
WINDOW category AS (PARTITION BY window_end, category_id)
QUALIFY rank <= 3
