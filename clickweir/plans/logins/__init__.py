"""Login monitoring: repeated failures, account takeovers, attack campaigns and anomalies."""

FAILED = "event_type <=> 'fail'"
SUCCEEDED = "event_type <=> 'success'"
