-- uses: topic_views
SELECT window_end, count(*) AS pv FROM topic_views GROUP BY ALL
