"""Readers: stored parquet tables, recorded API pages and the live store API."""
