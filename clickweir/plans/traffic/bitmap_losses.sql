-- uses: stored_views, visitor_bits
WITH sized AS (
    SELECT day, user_id, bit_no, unnest([16, 20, 24, 27, 29]) AS size_log2
    FROM stored_views JOIN visitor_bits USING (user_id)
), bits AS (
    SELECT day, size_log2, bit_no % (1 << size_log2), count(DISTINCT user_id) AS users
    FROM sized
    GROUP BY ALL
)
SELECT day, size_log2, sum(users)::BIGINT AS uv, count(*) AS bits_set,
       count(*) FILTER (users > 1) AS shared_bits, uv - bits_set AS lost
FROM bits
GROUP BY day, size_log2
