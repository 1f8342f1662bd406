-- uses: numbered_clicks
SELECT day, ad_id, count(*) FILTER (click_no <= 100) AS passed,
       count(*) FILTER (click_no > 100) AS blocked, count(DISTINCT user_id) AS users,
       count(*) FILTER (click_no = 101) AS blacklisted_users, blocked / count(*) AS blocked_share
FROM numbered_clicks
GROUP BY day, ad_id
