"""Structured Streaming jobs.

Each module provides a consumer, which accepts any streaming DataFrame, and a job that replays a stored
table through it in micro-batches. Plays can arrive arbitrarily late, so there are no watermarks; state
is kept in tables on shared storage rather than in executor memory.
"""
