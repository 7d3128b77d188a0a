"""Structured Streaming jobs over growing tables."""
