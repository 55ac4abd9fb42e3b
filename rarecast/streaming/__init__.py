"""Structured Streaming jobs over the accident feed."""
