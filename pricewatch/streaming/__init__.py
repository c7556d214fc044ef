"""Incremental versions of the replay and snapshot jobs (Structured Streaming)."""
