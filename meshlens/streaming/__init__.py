"""Structured Streaming versions of the ingest, rollup and detection jobs."""
