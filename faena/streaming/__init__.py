"""Structured Streaming jobs over arriving comments and export pages."""
