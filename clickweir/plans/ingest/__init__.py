"""Exactly-once ingestion of raw lines from topics and files into typed tables."""
