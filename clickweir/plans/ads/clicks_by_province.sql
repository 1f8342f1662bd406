-- uses: numbered_clicks
SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end, province,
       count(*) FILTER (click_no <= 100) AS cnt, count(*) FILTER (click_no > 100) AS blocked
FROM (SELECT ts, province, click_no, unnest(generate_series(1, 720)) AS step FROM numbered_clicks)
GROUP BY ALL
