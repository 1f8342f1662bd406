-- uses: topic_views
SELECT window_end, item_id, count(*) AS cnt FROM topic_views GROUP BY ALL
