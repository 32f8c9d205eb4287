"""Structured Streaming versions of the employee loads."""
