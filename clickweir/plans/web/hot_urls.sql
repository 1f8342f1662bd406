-- uses: requests_per_window
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url)::INTEGER AS rank,
       url, count(*) AS cnt
FROM requests_per_window
GROUP BY window_end, url
QUALIFY rank <= 3
