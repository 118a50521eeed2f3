"""Structured Streaming jobs over the listing change feed."""
