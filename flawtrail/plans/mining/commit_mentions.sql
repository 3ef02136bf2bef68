SELECT DISTINCT repo_id, hash, reference, fpath, {{reference_type}} AS reftype FROM {{id_matches}}
