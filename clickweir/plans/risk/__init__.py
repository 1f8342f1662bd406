"""Combine detector outputs into a unified alert feed and per-account risk profiles."""
