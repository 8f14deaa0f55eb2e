"""Structured Streaming versions of corpus ingestion and question retrieval."""
