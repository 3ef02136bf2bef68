"""Streaming jobs replayed over stored tables."""
