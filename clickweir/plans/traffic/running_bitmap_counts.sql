-- uses: topic_views, visitor_bits
SELECT seq, ts, window_end, count(DISTINCT bit_no) OVER (PARTITION BY window_end ORDER BY seq) AS uv
FROM topic_views JOIN visitor_bits USING (user_id)
