"""Batch jobs that persist their results: the preparation pipeline, reports and incremental updates."""
