"""Structured Streaming and incremental batch versions of the edge-log jobs."""
