"""Event sources: stored tables, raw lines, broker topics and file directories."""
