"""Pipeline monitoring: event arrival delays and streaming job health."""
