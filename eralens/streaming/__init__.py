"""Structured Streaming jobs. All of them can be stopped and restarted at any time."""
