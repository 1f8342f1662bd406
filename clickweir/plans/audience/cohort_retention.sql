-- uses: stored_views
WITH cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM stored_views
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_since, count(DISTINCT user_id) AS visitors,
       cohort_size, visitors / cohort_size AS retention
FROM stored_views JOIN cohorts USING (user_id)
GROUP BY cohort_day, day, cohort_size
