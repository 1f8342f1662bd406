-- uses: stored_views
WITH debuts AS (SELECT user_id, min(day) AS first_day FROM stored_views GROUP BY ALL)
SELECT day, count(*) AS pv, count(DISTINCT user_id) AS uv,
       (SELECT count(user_id) FROM debuts WHERE first_day = today.day) AS new_uv,
       (SELECT count(DISTINCT user_id) FROM stored_views week
        WHERE week.day BETWEEN today.day - 6 AND today.day) AS uv_7d
FROM stored_views today
GROUP BY day
