-- uses: topic_views, visitor_bits
SELECT window_end, count(DISTINCT bit_no) AS uv
FROM topic_views JOIN visitor_bits USING (user_id)
GROUP BY ALL
