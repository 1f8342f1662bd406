-- uses: numbered_clicks
WITH passed AS (SELECT * FROM numbered_clicks WHERE click_no <= 100)
SELECT day, level, province, city, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM (
    SELECT day, 'city' AS level, province, city, user_id FROM passed
    UNION ALL SELECT day, 'province', province, NULL, user_id FROM passed
    UNION ALL SELECT day, 'total', NULL, NULL, user_id FROM passed
)
GROUP BY ALL
