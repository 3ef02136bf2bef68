SELECT family_id, reference, family_size, count(DISTINCT repo_id) AS holders, family_size - holders AS lacking
FROM {{commit_mentions}} JOIN {{fork_families}} USING (repo_id)
GROUP BY family_id, reference, family_size
