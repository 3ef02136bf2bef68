SELECT DISTINCT repo_path, commit_hash, fpath, reference FROM {{added_line_ids}}
