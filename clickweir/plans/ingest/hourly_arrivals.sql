-- uses: parsed_clickstream
SELECT 'tail' AS label, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(reason) AS malformed, count(*) FILTER (reason IS NULL AND behavior = 'pv') AS views
FROM parsed_clickstream
GROUP BY ALL
