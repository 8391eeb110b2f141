"""Structured Streaming jobs: current selection, clicks per tab, incremental click ingest."""
