-- Every request once for each of its windows, with the watermark at its arrival.
-- uses: web_requests
WITH arrived AS (
    SELECT seq, url, ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 SECOND AS watermark
    FROM web_requests
)
SELECT seq, url, watermark, time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end
FROM (SELECT *, unnest(generate_series(1, 120)) AS step FROM arrived)
