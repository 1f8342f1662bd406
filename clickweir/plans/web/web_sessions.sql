-- uses: web_requests
WITH marked AS (
    SELECT *,
           ts > lag(ts) OVER (PARTITION BY ip ORDER BY ts, seq) + INTERVAL 30 MINUTE AS after_pause
    FROM web_requests
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit
    FROM marked
)
SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       first(url ORDER BY ts, seq) AS entry_url, last(url ORDER BY ts, seq) AS exit_url
FROM numbered
GROUP BY ip, visit
