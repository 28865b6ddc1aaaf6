"""Structured Streaming jobs: ingest inputs as they land, exactly once across restarts."""
