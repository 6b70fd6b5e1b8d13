"""Structured Streaming forms of the ingest and refine jobs."""
