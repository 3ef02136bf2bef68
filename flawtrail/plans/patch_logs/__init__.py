"""Text dumps of patch logs."""
