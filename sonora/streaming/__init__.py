"""Structured Streaming jobs over the reading log and landing archives."""
