"""Flawtrail finds vulnerability IDs in commit histories, patch logs and exploit catalogs with Spark."""

__version__ = "0.1.0"
