"""Web server log analytics: hot URLs and pages, late requests, sessions and request bursts."""
