-- uses: numbered_clicks
SELECT seq, click.user_id, click.ad_id, click.ts AT TIME ZONE 'UTC' AS ts, click_no,
       CASE WHEN click_no <= 100 THEN 'pass' WHEN click_no = 101 THEN 'alert'
            WHEN click_no > 101 THEN 'drop' ELSE 'invalid' END AS status
FROM ad_click_events click LEFT JOIN numbered_clicks USING (seq)
