-- uses: numbered_clicks
SELECT day, daily_limit, count(*) FILTER (click_no <= daily_limit) AS passed,
       count(*) FILTER (click_no > daily_limit) AS blocked,
       count(*) FILTER (click_no = daily_limit + 1) AS warnings
FROM (SELECT *, unnest([5, 10, 20, 50, 100, 200]) AS daily_limit FROM numbered_clicks)
GROUP BY ALL
