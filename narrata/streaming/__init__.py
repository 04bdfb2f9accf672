"""Structured Streaming versions of the dataset jobs."""
