-- Every creation with the first payment after it, however late.
-- uses: order_events
SELECT made.seq AS create_seq, made.order_id, made.ts AS create_ts,
       made.ts + INTERVAL 15 SECOND AS deadline, paid.ts AS pay_ts, paid.tx_id
FROM (SELECT * FROM order_events WHERE event_type = 'create') made
LEFT JOIN (SELECT * FROM order_events WHERE event_type = 'pay') paid
    ON paid.order_id = made.order_id AND (paid.ts, paid.seq) > (made.ts, made.seq)
QUALIFY row_number() OVER (PARTITION BY made.seq ORDER BY paid.ts, paid.seq) = 1
