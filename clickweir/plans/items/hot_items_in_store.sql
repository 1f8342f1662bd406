-- uses: sliding_item_views
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INTEGER AS rank,
       item_id, cnt
FROM sliding_item_views
QUALIFY rank <= 3
