"""Continuous ingest and incrementally maintained aggregates (Structured Streaming)."""
