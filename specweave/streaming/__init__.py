"""Structured Streaming jobs over the response log and newly landed raw files."""
