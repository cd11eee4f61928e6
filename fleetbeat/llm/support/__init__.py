"""Shared corpus utilities for tables, Arrow batches, word spans and connected components."""
