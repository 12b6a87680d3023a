"""Structured Streaming versions of the review jobs."""
