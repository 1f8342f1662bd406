-- uses: stored_views, visitor_bits
WITH bits AS (SELECT DISTINCT day, bit_no FROM stored_views JOIN visitor_bits USING (user_id))
SELECT days.day, count(*) FILTER (bits.day = days.day) AS uv_day, count(DISTINCT bit_no) AS uv_7d
FROM (SELECT DISTINCT day FROM bits) days JOIN bits ON bits.day BETWEEN days.day - 6 AND days.day
GROUP BY ALL
