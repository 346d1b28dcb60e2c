"""Structured Streaming ingest of fetch runs as their pages arrive."""
