"""Structured Streaming jobs over the rating topic."""
