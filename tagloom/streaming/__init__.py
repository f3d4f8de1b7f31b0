"""Structured Streaming jobs that update tables incrementally.

Each job has `writer`, which takes its input streams and returns a writer for the caller to trigger and start,
and `read`, which returns the current output table. Late rows are never dropped, and all jobs can be stopped and
restarted. State is persisted in the store's tables, never in executor memory.
"""
