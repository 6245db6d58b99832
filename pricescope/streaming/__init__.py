"""Structured Streaming jobs over arriving price rows."""
