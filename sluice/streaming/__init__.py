"""Structured Streaming jobs over the request topic."""
