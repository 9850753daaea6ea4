"""Structured Streaming versions of the bucket metrics and alert checks."""
