-- uses: topic_views
WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end, item_id,
           count(*) AS cnt
    FROM (SELECT item_id, ts, unnest(generate_series(1, 12)) AS step FROM topic_views)
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INTEGER AS rank,
       item_id, cnt
FROM counts
QUALIFY rank <= 3
