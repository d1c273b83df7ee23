"""Structured Streaming versions of the cleaning, merging and daily totals."""
