"""Structured Streaming jobs: the same folds as the batch queries, applied as data arrives."""
