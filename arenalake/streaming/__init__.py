"""Structured Streaming jobs over the hit stream."""
