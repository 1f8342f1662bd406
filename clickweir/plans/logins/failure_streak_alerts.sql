-- uses: failure_streaks
SELECT user_id, alert_ts, '短时间内连续登录失败报警' AS msg FROM failure_streaks
