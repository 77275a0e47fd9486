"""Structured Streaming jobs over the claims feed."""
