"""Incremental ingestion and incremental daily metrics with Structured Streaming."""
