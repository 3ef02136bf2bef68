"""Graph queries for ancestry, renames and clusters."""
