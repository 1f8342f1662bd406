-- uses: sign_ins
SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end, ip,
       count(DISTINCT user_id) AS accounts, count(*) AS failures
FROM (SELECT *, unnest(generate_series(1, 12)) AS step FROM sign_ins WHERE failed AND ip <> '')
GROUP BY ALL
HAVING accounts >= 5
