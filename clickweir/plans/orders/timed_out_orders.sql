-- uses: next_payments
SELECT create_seq, order_id, create_ts, deadline, pay_ts AS late_pay_ts
FROM next_payments
WHERE pay_ts IS NULL OR pay_ts >= deadline
