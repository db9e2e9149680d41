"""Incremental runs of the sync jobs with Structured Streaming."""
