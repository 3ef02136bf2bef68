SELECT repo_id, module_key, catalog_id, name, path, mod_time, coalesce(listed, []) AS ids
FROM {{module_records}}
SEMI JOIN (FROM {{readable_catalogs}} WHERE is_current) USING (catalog_id)
LEFT JOIN (
    SELECT catalog_id, module_key, list(reference ORDER BY reference) AS listed FROM {{module_listings}} GROUP BY ALL
) USING (catalog_id, module_key)
