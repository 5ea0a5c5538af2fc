"""Structured Streaming jobs: continuous ingest and live hourly tables."""
