"""Continuous versions of the extraction and harvest jobs (Structured Streaming)."""
