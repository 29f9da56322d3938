"""Batch jobs that persist their results. Each is safe to retry after a failure."""
