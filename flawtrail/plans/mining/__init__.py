"""IDs mentioned in commits and the related code changes."""
