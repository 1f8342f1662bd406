-- uses: next_payments
SELECT date_trunc('hour', create_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS created,
       count(*) FILTER (wait < 15) AS paid, count(*) FILTER (wait >= 15) AS paid_late,
       count(*) FILTER (wait IS NULL) AS unpaid,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS p50_wait_s,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 95 + 99) // 100] AS p95_wait_s
FROM (SELECT *, date_diff('second', create_ts, pay_ts) AS wait FROM next_payments)
GROUP BY ALL
