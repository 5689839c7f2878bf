"""Structured Streaming jobs that update results incrementally and restart without data loss or duplicates."""
