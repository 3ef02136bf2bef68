SELECT repo_id, hash, fpath, line_no, match_no, raw_id FROM {{id_matches}}
