"""Structured Streaming forms of the ingestion jobs."""
