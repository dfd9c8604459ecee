"""Request handling on Structured Streaming."""
