"""Structured Streaming entry points that incrementally update stored tables."""
