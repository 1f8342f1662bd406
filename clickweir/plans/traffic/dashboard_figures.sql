-- uses: topic_views, visitor_bits
WITH traffic AS (
    SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
           count(DISTINCT bit_no) AS bitmap_uv
    FROM topic_views JOIN visitor_bits USING (user_id)
    GROUP BY ALL
), leaders AS (
    SELECT window_end, item_id AS top_item_id, count(*) AS top_item_cnt
    FROM topic_views
    GROUP BY window_end, item_id
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) = 1
)
SELECT * FROM traffic JOIN leaders USING (window_end)
