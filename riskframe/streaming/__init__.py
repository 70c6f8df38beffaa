"""Structured Streaming jobs that keep profiles, scores and monitoring reports up to date."""
