"""First sightings, tags and the scan ledger."""
