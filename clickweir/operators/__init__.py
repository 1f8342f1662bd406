"""Reusable DataFrame operators. The event-time column is ``ts`` unless an argument overrides it."""
