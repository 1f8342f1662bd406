-- uses: web_requests
WITH pages AS (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
           regexp_extract(url, '^[^?#]*') AS page, count(*) AS cnt, count(DISTINCT ip) AS ips
    FROM web_requests
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, page)::INTEGER AS rank,
       page, cnt, ips
FROM pages
WHERE NOT regexp_matches(translate(page, 'CGIJNOPS', 'cgijnops'), '\.(css|js|png|jpg|ico)$')
QUALIFY rank <= 10
