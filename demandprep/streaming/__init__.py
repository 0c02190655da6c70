"""Structured Streaming jobs that incrementally update stored tables as reports and files arrive."""
