SELECT DISTINCT ON {{sighting_identity}} * EXCLUDE (record_id, file_name)
FROM (
    SELECT * FROM {{backfill_sightings}} ANTI JOIN scan_ledger USING (repo_id, hash)
    UNION ALL BY NAME
    SELECT * FROM {{source_records}}
)
ORDER BY record_id NULLS FIRST
