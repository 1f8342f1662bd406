-- uses: next_payments
SELECT *, 'payed success' AS msg FROM next_payments WHERE pay_ts < deadline
UNION ALL
SELECT create_seq, order_id, create_ts, deadline, NULL, NULL, 'timeout'
FROM next_payments
WHERE pay_ts IS NULL OR pay_ts >= deadline
