WITH objects AS {{module_objects}}
SELECT catalog_id, NULL::VARCHAR AS module_key, NULL::VARCHAR AS field, 'unreadable_catalog' AS problem
FROM module_catalogs ANTI JOIN {{readable_catalogs}} USING (catalog_id)
UNION ALL
SELECT catalog_id, module_key, field, 'missing_field'
FROM (
    SELECT *, unnest(['description', 'disclosure_date', 'fullname', 'mod_time', 'name', 'path', 'references']) AS field
    FROM objects
)
WHERE NOT list_contains(json_keys(record), field)
UNION ALL
SELECT catalog_id, module_key, 'disclosure_date', 'bad_date' FROM objects
WHERE (record ->> 'disclosure_date') IS NOT NULL AND disclosure_date IS NULL
UNION ALL
SELECT catalog_id, module_key, 'mod_time', 'bad_date' FROM objects
WHERE (record ->> 'mod_time') IS NOT NULL AND mod_time IS NULL
