-- uses: stored_views
SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, ts, unnest(generate_series(1, 12)) AS step FROM stored_views)
GROUP BY ALL
