-- uses: numbered_clicks, stored_clickstream
SELECT seq, click.user_id, ad_id, click.ts AS click_ts, min(buy.ts) AS buy_ts
FROM numbered_clicks click
LEFT JOIN (SELECT * FROM stored_clickstream WHERE behavior = 'buy') buy
    ON buy.user_id = click.user_id AND buy.ts >= click.ts AND buy.ts < click.ts + INTERVAL 1 HOUR
GROUP BY ALL
