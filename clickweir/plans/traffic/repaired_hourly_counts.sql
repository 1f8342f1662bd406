-- uses: views_as_arrived
SELECT window_end, count(*) FILTER (in_time) AS live_pv,
       count(DISTINCT user_id) FILTER (in_time) AS live_uv,
       count(*) AS pv, count(DISTINCT user_id) AS uv, pv <> live_pv AS repaired
FROM (SELECT *, coalesce(watermark < window_end, true) AS in_time FROM views_as_arrived)
GROUP BY window_end
