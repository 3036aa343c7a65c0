"""Structured Streaming versions of the sync and of the running totals."""
