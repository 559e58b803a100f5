"""Structured Streaming jobs: incremental landing and running trip aggregates."""
