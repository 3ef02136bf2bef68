SELECT repo_id, ref_name, coalesce(new_hash, old_hash) AS hash, old_hash,
    CASE WHEN old_hash IS NULL THEN 'inserted' WHEN new_hash <> old_hash THEN 'moved' ELSE 'kept' END AS action
FROM {{tag_candidates}}
