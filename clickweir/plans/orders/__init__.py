"""Order and payment jobs: timeouts, payment latency, payment exceptions and current state."""

CREATED = "event_type = 'create'"
PAID = "event_type = 'pay'"
