"""Runnable jobs. Each reads tables from a data directory, applies operators and returns the result."""
