"""Batch jobs: each one validates its input, runs operators and writes to a given location."""
