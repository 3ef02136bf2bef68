"""Resumable Structured Streaming jobs over folders of incoming files."""
