"""Incremental ingest of arriving deliveries with Structured Streaming."""
