SELECT repo_id, hash,
    CASE WHEN scans IS NULL THEN 'new' WHEN exported THEN 'done' ELSE 'gone' END AS status, first_scanned_at
FROM (SELECT DISTINCT repo_id, hash, true AS exported FROM commits)
FULL JOIN (
    SELECT repo_id, hash, count(*) AS scans, timezone('UTC', min(scanned_at)) AS first_scanned_at
    FROM scan_ledger
    GROUP BY ALL
) USING (repo_id, hash)
