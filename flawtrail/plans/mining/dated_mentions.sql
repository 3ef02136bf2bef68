-- Mentions with the fields of their commits.
SELECT * EXCLUDE (modifications) FROM {{commit_mentions}} JOIN {{distinct_commits}} USING (repo_id, hash)
