"""Structured Streaming jobs that incrementally update tables from API responses and pull request updates."""
