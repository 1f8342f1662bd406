-- uses: web_requests
WITH loads AS (
    SELECT this.seq, this.ip, this.ts, count(*) AS requests
    FROM web_requests this
    JOIN web_requests other
        ON other.ip = this.ip AND other.ts > this.ts - INTERVAL 60 SECOND AND other.ts <= this.ts
    GROUP BY ALL
)
SELECT ip, ts::DATE AS day, min(ts) AS first_ts, max(requests) AS peak_load, count(*) AS over_limit
FROM loads
WHERE requests > 30
GROUP BY ALL
