"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and a folder on shared storage for its checkpoint, state and results.
A job restarted with the same folder resumes from its checkpoint, and batch processing is idempotent.
"""
