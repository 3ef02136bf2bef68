"""Queries over raw git dumps."""
