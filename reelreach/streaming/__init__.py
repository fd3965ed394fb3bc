"""Structured Streaming jobs that update tables as rentals arrive."""
