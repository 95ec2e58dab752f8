"""Readers: stored tables, the two board topics (batch and stream), files."""
