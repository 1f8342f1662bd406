-- uses: topic_views
SELECT seq, ts, window_end,
       count(DISTINCT user_id) OVER (PARTITION BY window_end ORDER BY ts, seq) AS uv
FROM topic_views
