"""Incremental ingest of extract files as they land (Structured Streaming)."""
