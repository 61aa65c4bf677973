"""Structured Streaming flows: bronze ingest, silver fan-out and gold aggregates."""
