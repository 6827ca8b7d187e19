"""Structured Streaming jobs over arriving observation lines."""
