"""Scans of stored tables, feed parsing and writes of change tables."""
