-- uses: topic_views
SELECT window_end, count(DISTINCT user_id) AS uv FROM topic_views GROUP BY ALL
