"""Structured Streaming queries that keep stored tables up to date.

Each query takes a streaming DataFrame from any source and returns a ``DataStreamWriter``, so the
caller chooses the checkpoint location and the trigger. Edits can arrive days late and must still
be processed, so no query sets a watermark.
"""
