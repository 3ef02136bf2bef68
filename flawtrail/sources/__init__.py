"""Readers that load stored tables and raw files into DataFrames with explicit schemas."""
