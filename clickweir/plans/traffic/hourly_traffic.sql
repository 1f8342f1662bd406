-- uses: stored_views, visitor_bits
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(DISTINCT bit_no) AS bitmap_uv
FROM stored_views LEFT JOIN visitor_bits USING (user_id)
GROUP BY ALL
