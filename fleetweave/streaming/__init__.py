"""Structured Streaming jobs that update tables as log lines arrive."""
