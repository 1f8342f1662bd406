-- uses: promotions
WITH RECURSIVE reached (channel, user_id, depth, ts) AS (
    SELECT channel, user_id, 1, ts FROM promotions WHERE behavior = 'click' AND user_id IS NOT NULL
    UNION
    SELECT later.channel, later.user_id, depth + 1, later.ts
    FROM reached
    JOIN promotions later
        ON later.user_id = reached.user_id AND later.channel IS NOT DISTINCT FROM reached.channel
        AND later.behavior = ['download', 'install', 'uninstall'][depth] AND later.ts >= reached.ts
)
SELECT channel, count(DISTINCT user_id) AS clicked,
       count(DISTINCT user_id) FILTER (depth = 2) AS downloaded,
       count(DISTINCT user_id) FILTER (depth = 3) AS installed,
       count(DISTINCT user_id) FILTER (depth = 4) AS uninstalled
FROM reached
GROUP BY ALL
