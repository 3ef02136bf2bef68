WITH in_force AS (
    SELECT catalog_id, lead(fetched_at) OVER (PARTITION BY repo_id ORDER BY catalog_no) AS replaced_at
    FROM {{readable_catalogs}}
),
offers AS (SELECT * FROM {{module_listings}} JOIN in_force USING (catalog_id))
SELECT m.repo_id, m.hash, m.reference, m.committer_date, count(DISTINCT o.repo_id) AS sources_with_module
FROM {{dated_mentions}} m
LEFT JOIN offers o ON o.reference = m.reference AND o.fetched_at <= m.committer_date
    AND m.committer_date < coalesce(o.replaced_at, 'infinity')
WHERE m.reference LIKE 'CVE-%'
GROUP BY ALL
