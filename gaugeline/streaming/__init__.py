"""Structured Streaming jobs that incrementally update stored results as runs, solver lines and downloads arrive."""
