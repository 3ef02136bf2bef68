SELECT catalog_id, module_key, repo_id, fetched_at, record ->> 'name' AS name, record ->> 'fullname' AS fullname,
    record ->> 'path' AS path, record ->> 'description' AS description, disclosure_date, mod_time,
    from_json(record -> 'references', '["VARCHAR"]') AS refs
FROM {{module_objects}}
