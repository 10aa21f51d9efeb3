"""Structured Streaming versions of the ingest and the running aggregates."""
