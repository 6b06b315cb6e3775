"""Structured Streaming versions of the rental, sales and call-log jobs."""
