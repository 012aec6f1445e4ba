"""Structured Streaming jobs that process incoming lines, shards, vectors and reports."""
