WITH exported AS (SELECT DISTINCT repo_id, hash FROM commits),
fresh AS (SELECT * FROM {{backfill_sightings}} ANTI JOIN scan_ledger USING (repo_id, hash)),
counted AS (
    SELECT repo_id, 'skipped' AS kind FROM exported SEMI JOIN scan_ledger USING (repo_id, hash)
    UNION ALL SELECT repo_id, 'processed' FROM exported ANTI JOIN scan_ledger USING (repo_id, hash)
    UNION ALL SELECT repo_id, 'matched' FROM fresh GROUP BY repo_id, hash
    UNION ALL SELECT repo_id, 'new' FROM fresh
    UNION ALL SELECT repo_id, 'old' FROM {{source_records}}
    UNION ALL SELECT repo_id, 'stored' FROM {{update_sightings}}
)
SELECT repo_id,
    count(*) FILTER (kind = 'skipped') AS commits_skipped,
    count(*) FILTER (kind = 'processed') AS commits_processed,
    count(*) FILTER (kind = 'matched') AS commits_matched,
    count(*) FILTER (kind = 'new') AS new_rows,
    count(*) FILTER (kind = 'old') AS old_rows,
    count(*) FILTER (kind = 'stored') AS stored_rows
FROM repos LEFT JOIN counted USING (repo_id)
GROUP BY repo_id
