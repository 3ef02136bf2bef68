SELECT repo_id, hash, msg, author_date, author_timezone, committer_date, committer_timezone, branches,
    in_main_branch, "merge", parents, project_name, project_path, clone_url AS data_source,
    author.name AS author_name, author.email AS author_email,
    committer.name AS committer_name, committer.email AS committer_email, reference, fpath
FROM {{dated_mentions}} JOIN repos USING (repo_id)
