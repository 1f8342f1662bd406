-- uses: stored_views
SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end, item_id,
       count(*) AS cnt
FROM (SELECT item_id, ts, unnest(generate_series(1, 12)) AS step FROM stored_views)
WHERE item_id IS NOT NULL
GROUP BY ALL
