"""Structured Streaming jobs over a watched folder."""
