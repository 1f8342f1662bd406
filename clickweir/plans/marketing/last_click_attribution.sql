-- uses: promotions
WITH installs AS (
    SELECT user_id, min(ts) AS install_ts
    FROM promotions
    WHERE behavior = 'install' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT installs.user_id, install_ts, channel, ts AS click_ts
FROM installs
LEFT JOIN promotions click
    ON click.user_id = installs.user_id AND behavior = 'click' AND channel IS NOT NULL
    AND ts <= install_ts AND ts > install_ts - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY installs.user_id ORDER BY ts DESC, channel) = 1
