-- uses: order_events
SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
       min(ts) FILTER (event_type = 'pay') AS pay_ts,
       first(tx_id ORDER BY ts, seq) FILTER (event_type = 'pay') AS tx_id,
       last(event_type ORDER BY ts, seq) AS last_event, max(ts) AS last_ts, count(*) AS events
FROM order_events
GROUP BY ALL
