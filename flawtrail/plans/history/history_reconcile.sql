WITH sides AS (
    SELECT repo_id, hash, reference, fpath, true AS mined FROM {{commit_mentions}}
    UNION ALL
    SELECT repo_id, hash, reference, fpath, false FROM {{load_stored_sightings}}
    WHERE hash IS NOT NULL AND reference IS NOT NULL
)
SELECT repo_id, hash, reference, fpath,
    CASE
        WHEN bool_and(mined) THEN 'missing'
        WHEN bool_or(mined) THEN 'confirmed'
        WHEN bool_or(exported) THEN 'stale'
        ELSE 'orphaned'
    END AS status,
    count(*) FILTER (NOT mined) AS stored_copies
FROM sides LEFT JOIN (SELECT DISTINCT repo_id, hash, true AS exported FROM commits) USING (repo_id, hash)
GROUP BY repo_id, hash, reference, fpath
