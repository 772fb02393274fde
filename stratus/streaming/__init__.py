"""Structured Streaming and incremental versions of the decode and aggregation jobs."""
