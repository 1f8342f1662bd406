-- The clicks with a user, an ad and a time, numbered within their user's day on that ad.
SELECT *, ts::DATE AS day,
       row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY ts, seq) AS click_no
FROM (SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM ad_click_events)
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
