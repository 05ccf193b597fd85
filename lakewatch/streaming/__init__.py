"""Structured Streaming forms of audit ingest and usage counting."""
