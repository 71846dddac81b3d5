"""Structured Streaming jobs: the request consumer and incremental totals."""
