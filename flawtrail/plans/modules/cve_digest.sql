WITH events AS (
    SELECT reference, repo_id, hash, NULL AS module_key, committer_date AS seen_at, committer_date AS active_at,
        false AS is_offered
    FROM {{dated_mentions}}
    UNION ALL
    SELECT reference, l.repo_id, NULL, module_key, l.fetched_at, if(is_current, mod_time, NULL), is_current
    FROM {{module_listings}} l JOIN {{readable_catalogs}} USING (catalog_id)
),
judged AS (
    SELECT *, seen_at < TIMESTAMP '2025-12-24' AS is_old, active_at >= TIMESTAMP '2025-12-24' AS is_recent
    FROM events
    WHERE starts_with(reference, 'CVE-')
)
SELECT reference,
    CASE WHEN NOT bool_or(is_old) THEN 'new_id'
        WHEN bool_or(is_offered) AND NOT bool_or(is_old AND hash IS NULL) THEN 'new_exploit'
        ELSE 'known' END AS status,
    count(DISTINCT hash) FILTER (is_recent) AS recent_commits,
    count(DISTINCT (repo_id, module_key)) FILTER (is_recent AND hash IS NULL) AS recent_modules,
    count(DISTINCT repo_id) FILTER (hash IS NOT NULL)
        - count(DISTINCT repo_id) FILTER (hash IS NOT NULL AND is_old) AS new_repos,
    max(active_at) AS last_activity
FROM judged
GROUP BY reference
HAVING bool_or(is_recent)
