"""Batch jobs that read input, persist state where needed, and publish results."""
