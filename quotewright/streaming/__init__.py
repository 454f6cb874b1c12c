"""Structured Streaming services and utilities for replaying stored feeds through them."""
