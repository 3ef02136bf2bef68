"""Batch entry points: each takes input DataFrames and an output folder, and publishes one complete run."""
