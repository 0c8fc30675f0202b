"""Structured Streaming forms of the ingest and consumption jobs."""
