SELECT repo_id, hash, 'COMMIT_MSG' AS fpath, NULL::INTEGER AS line_no, msg AS text, true AS in_message
FROM {{distinct_commits}}
UNION ALL
SELECT repo_id, hash, new_path, line_no, text, false FROM {{changed_lines}} WHERE kind = 'added'
