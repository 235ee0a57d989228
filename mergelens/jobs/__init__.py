"""Idempotent batch jobs. Each reads its input from storage and persists its output."""
