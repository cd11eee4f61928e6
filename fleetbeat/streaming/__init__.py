"""Structured Streaming jobs. Each starts its queries on a `StreamRunner` and returns its tables."""
