"""Trends, spread and overlap of mentions."""
