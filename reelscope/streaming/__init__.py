"""Incremental ingest of delivered files with Structured Streaming."""
