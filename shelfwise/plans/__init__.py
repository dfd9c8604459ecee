"""Batch jobs: each reads the store's tables from a folder and returns its result."""
