SELECT reference, min(seen_at) AS first_seen, count(DISTINCT mined) AS mined_commits,
    count(DISTINCT kept) AS stored_commits, count(DISTINCT logged) AS log_commits, count(module) AS modules
FROM (
    SELECT reference, committer_date AS seen_at, hash AS mined FROM {{dated_mentions}}
    UNION ALL BY NAME
    SELECT upper(reference) AS reference, committer_date AS seen_at, hash AS kept FROM {{load_stored_sightings}}
    UNION ALL BY NAME
    SELECT reference, committer_date AS seen_at, commit_hash AS logged FROM {{added_line_ids}}
    UNION ALL BY NAME
    SELECT reference, first_listed_at AS seen_at, module_key AS module FROM {{module_reference_index}}
)
WHERE reference IS NOT NULL
GROUP BY reference
