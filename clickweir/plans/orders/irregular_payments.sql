-- uses: order_events
WITH payments AS (
    SELECT DISTINCT order_id, tx_id, ts FROM order_events WHERE event_type = 'pay'
), checked AS (
    SELECT *,
           (SELECT max(made.ts) FROM order_events made
            WHERE made.event_type = 'create' AND made.order_id = paid.order_id
              AND made.ts <= paid.ts
           ) AS created,
           count(DISTINCT nullif(tx_id, '')) OVER (PARTITION BY order_id) AS transactions,
           count(DISTINCT order_id) OVER (PARTITION BY tx_id) AS orders_paid
    FROM payments paid
)
SELECT order_id, tx_id, ts, 'no_create' AS problem FROM checked WHERE created IS NULL
UNION ALL SELECT order_id, tx_id, ts, 'late' FROM checked WHERE ts >= created + INTERVAL 15 SECOND
UNION ALL SELECT order_id, tx_id, ts, 'no_tx' FROM checked WHERE tx_id = ''
UNION ALL SELECT order_id, tx_id, ts, 'double_charge' FROM checked
          WHERE tx_id <> '' AND transactions > 1
UNION ALL SELECT order_id, tx_id, ts, 'shared_tx' FROM checked WHERE tx_id <> '' AND orders_paid > 1
