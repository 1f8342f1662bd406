-- uses: promotions
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(10 * step) AS window_end
    FROM (SELECT *, unnest(generate_series(1, 360)) AS step FROM promotions)
    WHERE behavior IS DISTINCT FROM 'uninstall'
)
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, channel, behavior, count(*) AS cnt
FROM placed
GROUP BY ALL
