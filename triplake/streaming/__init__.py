"""Structured Streaming versions of cleaning and running counts."""
