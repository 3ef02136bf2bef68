-- The columns in which two records of one sighting agree.
repo_id, hash, msg, author_date, author_timezone, committer_date, committer_timezone, in_main_branch, "merge",
project_name, project_path, data_source, author_name, author_email, committer_name, committer_email, reference, fpath
