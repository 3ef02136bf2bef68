SELECT * FROM {{backfill_sightings}}
