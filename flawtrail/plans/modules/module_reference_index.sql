SELECT l.repo_id, module_key, reference, min(l.fetched_at) AS first_listed_at, max(l.fetched_at) AS last_listed_at,
    bool_or(is_current) AS is_current
FROM {{module_listings}} l JOIN {{readable_catalogs}} USING (catalog_id)
GROUP BY ALL
