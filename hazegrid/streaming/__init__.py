"""Structured Streaming jobs that incrementally maintain stored tables.

Results are independent of micro-batch boundaries and restarts.
"""
