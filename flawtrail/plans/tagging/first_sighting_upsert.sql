SELECT repo_id, ref_name, if(action = 'kept', old_hash, new_hash) AS hash, old_hash, action
FROM (
    SELECT t.*,
        CASE
            WHEN old_hash IS NULL THEN 'inserted'
            WHEN new_date < c.author_date OR (new_date = c.author_date AND new_hash < old_hash) THEN 'moved'
            ELSE 'kept'
        END AS action
    FROM {{tag_candidates}} t LEFT JOIN {{distinct_commits}} c ON c.repo_id = t.repo_id AND c.hash = t.old_hash
)
