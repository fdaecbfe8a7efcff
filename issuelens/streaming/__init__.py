"""Structured Streaming jobs: landing topic messages, ingest, landing volume, class shares, scoring."""
