"""Structured Streaming forms of the order jobs."""
