-- uses: clickstream_events, web_requests, order_events
WITH timed AS (
    SELECT 'behavior_lines' AS feed, seq, epoch_us(ts) AS micros FROM clickstream_events
    UNION ALL SELECT 'access_lines', seq, epoch_us(ts) FROM web_requests
    UNION ALL SELECT 'order_file_lines', seq, epoch_us(ts) FROM order_events
    UNION ALL SELECT 'ad_click_events', seq, epoch_us(ts) FROM ad_click_events
    UNION ALL SELECT 'login_events', seq, epoch_us(ts) FROM login_events
), lags AS (
    SELECT feed, max(micros) OVER (PARTITION BY feed ORDER BY seq) - micros AS behind
    FROM timed
    WHERE micros IS NOT NULL
)
SELECT feed, count(*) AS events, count(*) FILTER (behind > 0) AS out_of_order,
       count(*) FILTER (behind > 1000000) AS over_1s,
       count(*) FILTER (behind > 61000000) AS over_61s,
       max(behind) // 1000 AS max_lag_ms
FROM lags
GROUP BY ALL
