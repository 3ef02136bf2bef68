WITH old AS (FROM {{source_records}}),
old_identities AS (SELECT to_json({{sighting_identity}}) FROM old),
redone AS (
    SELECT repo_id, hash FROM commits
    INTERSECT
    (SELECT repo_id, hash FROM scan_ledger UNION SELECT repo_id, hash FROM old)
),
versions AS (
    SELECT *, 'mined' AS action FROM {{backfill_sightings}} SEMI JOIN redone USING (repo_id, hash)
    UNION ALL BY NAME
    SELECT * EXCLUDE (raw_id), if(regexp_full_match(raw_id, {{id_regex}}), {{normal_form}}, raw_id) AS reference,
        'respelled' AS action
    FROM (SELECT * RENAME (reference AS raw_id) FROM old ANTI JOIN redone USING (repo_id, hash))
)
SELECT DISTINCT ON {{sighting_identity}} * EXCLUDE (record_id, file_name)
    REPLACE (if(to_json({{sighting_identity}}) IN (FROM old_identities), 'kept', action) AS action)
FROM versions
ORDER BY record_id
