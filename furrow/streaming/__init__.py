"""Structured Streaming versions of the batch loads."""
