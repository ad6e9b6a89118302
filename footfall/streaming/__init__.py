"""Structured Streaming jobs that incrementally update a table store and resume after a restart."""
