"""Readers and writers: store tables, files, databases, models and messages."""
