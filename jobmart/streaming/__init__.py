"""Structured Streaming jobs: continuous unification, live counts, request de-duplication."""
