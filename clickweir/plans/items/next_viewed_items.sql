-- uses: browse_steps
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id)::INTEGER AS rank,
       next_item_id, cnt
FROM browse_steps
QUALIFY rank <= 3
