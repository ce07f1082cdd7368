"""Structured Streaming jobs over a trip log that arrives as files."""
