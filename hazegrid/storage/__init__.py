"""Idempotent table writes: reruns overwrite earlier output, and partial writes are never treated as complete."""
