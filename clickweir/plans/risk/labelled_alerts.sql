-- uses: blacklist_warnings, failure_streaks, failure_pairs, timed_out_orders
SELECT 'black' AS label, user_id AS subject_id, ts AS alert_ts FROM blacklist_warnings
UNION ALL SELECT 'login_streak', user_id, alert_ts FROM failure_streaks
UNION ALL SELECT 'login_pair', user_id, second_ts FROM failure_pairs
UNION ALL SELECT 'timeout', order_id, deadline FROM timed_out_orders
