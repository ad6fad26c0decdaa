"""Structured Streaming versions of the jobs that follow live feeds."""
