-- Mentions in the added lines of a named file, with the fields of their commits.
SELECT * EXCLUDE (modifications)
FROM (SELECT DISTINCT repo_id, hash, reference, fpath FROM {{id_matches}} WHERE NOT in_message AND fpath IS NOT NULL)
JOIN {{distinct_commits}} USING (repo_id, hash)
