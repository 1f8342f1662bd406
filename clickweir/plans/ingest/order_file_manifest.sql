-- uses: parsed_order_lines
SELECT file_name, count(*) AS lines, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM parsed_order_lines
GROUP BY ALL
