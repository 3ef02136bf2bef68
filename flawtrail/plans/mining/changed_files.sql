SELECT repo_id, hash, commit_seq, author_date, committer_date,
    file.old_path, file.new_path, file.change_type, file.added, file.deleted
FROM (
    SELECT repo_id, hash, commit_seq, author_date, committer_date, unnest(modifications) AS file
    FROM {{distinct_commits}}
)
