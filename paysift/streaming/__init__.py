"""Structured Streaming jobs that keep tables up to date, with exactly-once semantics across restarts."""
