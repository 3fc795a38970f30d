"""Structured Streaming jobs: ingest, live features, gap sessions and scoring."""
