"""Structured Streaming jobs over landed pages and raw files."""
