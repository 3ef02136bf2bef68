WITH files AS {{changed_files}},
lines AS (
    SELECT repo_id, hash, old_path, new_path, change_type, 'added' AS kind, unnest(added) AS line FROM files
    UNION ALL
    SELECT repo_id, hash, old_path, new_path, change_type, 'deleted', unnest(deleted) FROM files
)
SELECT * EXCLUDE (line), line.line_no, line.text FROM lines WHERE line IS NOT NULL
