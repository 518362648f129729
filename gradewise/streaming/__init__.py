"""Structured Streaming jobs: best-attempt ingest, statistics, counts, requests."""
