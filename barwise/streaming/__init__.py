"""Structured Streaming jobs over vendor fetches."""
