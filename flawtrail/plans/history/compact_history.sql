WITH survivors AS (
    SELECT DISTINCT ON {{sighting_identity}} record_id, true AS survives FROM {{source_records}} ORDER BY record_id
),
files AS (
    SELECT repo_id, file_name,
        CASE
            WHEN file_name = outfile_basename || '.json' THEN 'rewritten'
            WHEN starts_with(file_name, outfile_basename) AND ends_with(file_name, '.json') THEN 'folded'
            ELSE 'ignored'
        END AS action,
        count(*) AS records, count(survives) AS kept
    FROM stored_sightings LEFT JOIN repos USING (repo_id) LEFT JOIN survivors USING (record_id)
    GROUP BY ALL
)
SELECT * REPLACE (if(action = 'ignored', NULL, kept) AS kept) FROM files
