"""Structured Streaming jobs over the encounter feed."""
