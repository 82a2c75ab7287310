"""Structured Streaming jobs that clean and monitor incoming files."""
