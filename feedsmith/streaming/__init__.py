"""Structured Streaming versions of the standardization and profiling jobs."""
