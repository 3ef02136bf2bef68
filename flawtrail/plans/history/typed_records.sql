SELECT record_id, file_name, repo_id, hash, msg,
    if(regexp_full_match(author_date, {{iso_instant}}),
        timezone('UTC', TRY_CAST(author_date AS TIMESTAMPTZ)), NULL) AS author_date,
    author_timezone,
    if(regexp_full_match(committer_date, {{iso_instant}}),
        timezone('UTC', TRY_CAST(committer_date AS TIMESTAMPTZ)), NULL) AS committer_date,
    committer_timezone, branches, in_main_branch, "merge", parents, project_name, project_path, data_source,
    author_name, author_email, committer_name, committer_email, reference, fpath
FROM stored_sightings
