"""Structured Streaming jobs.

Each takes a streaming DataFrame from any source and returns a ``DataStreamWriter``, leaving the checkpoint location
and trigger to the caller. Batch processing is idempotent, so a restart neither loses nor duplicates rows.
"""
