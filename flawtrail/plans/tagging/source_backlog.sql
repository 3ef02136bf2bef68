SELECT repo_id, last_scanned_at, count(hash) AS pending, count(*) FILTER (exported_at < last_scanned_at) AS overlooked,
    min(exported_at) AS waiting_since
FROM repos
LEFT JOIN (SELECT repo_id, timezone('UTC', max(scanned_at)) AS last_scanned_at FROM scan_ledger GROUP BY repo_id)
    USING (repo_id)
LEFT JOIN (FROM {{distinct_commits}} ANTI JOIN scan_ledger USING (repo_id, hash)) USING (repo_id)
GROUP BY ALL
