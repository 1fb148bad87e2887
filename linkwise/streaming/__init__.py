"""Structured Streaming jobs over arriving reviews."""
