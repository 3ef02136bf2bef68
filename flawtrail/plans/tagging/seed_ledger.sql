WITH marked AS (SELECT repo_id, hash FROM {{reached_commits}} WHERE ref_type = 'tag' AND ref_name = 'last_run'),
scanned AS (SELECT repo_id, hash, timezone('UTC', min(scanned_at)) AS first_scanned_at FROM scan_ledger GROUP BY ALL)
SELECT repo_id, hash,
    CASE WHEN scanned.hash IS NULL THEN 'marker' WHEN marked.hash IS NULL THEN 'ledger' ELSE 'both' END AS known_from,
    first_scanned_at
FROM marked FULL JOIN scanned USING (repo_id, hash)
