-- uses: clickstream_events
SELECT seq, user_id, item_id, ts, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 SECOND AS watermark
FROM clickstream_events
QUALIFY behavior = 'pv'
