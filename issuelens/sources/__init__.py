"""Scans and sinks: stored tables, the issue table store, the landing zone, API pages, topics."""
