"""Structured Streaming jobs: land, dispatch, deduplicate and ingest continuously, with checkpointed progress."""
