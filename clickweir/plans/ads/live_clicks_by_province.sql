-- The first 100 clicks of a day by arrival, in those of their windows that were open by then.
WITH arrivals AS (
    SELECT ts, province,
           row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY seq) AS click_no,
           max(ts) OVER (ORDER BY seq) AS clock
    FROM (SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM ad_click_events)
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
)
SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end, province,
       count(*) AS cnt
FROM (SELECT *, unnest(generate_series(1, 720)) AS step FROM arrivals WHERE click_no <= 100)
WHERE window_end > clock
GROUP BY ALL
