"""Structured Streaming ingest and continuously updated aggregates."""
