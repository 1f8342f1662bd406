-- Each visitor's bit in a bitmap of 2^29 bits.
-- uses: topic_views, stored_views
SELECT user_id,
       list_reduce([ascii(digit)::BIGINT FOR digit IN string_split(user_id::VARCHAR, '')],
                   lambda hash, code: (hash * 71 + code) % 536870912) AS bit_no
FROM (SELECT user_id FROM topic_views UNION SELECT user_id FROM stored_views)
WHERE user_id IS NOT NULL
