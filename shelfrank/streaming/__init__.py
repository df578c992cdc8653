"""Structured Streaming jobs: consume-once ingest of arriving files and running totals."""
