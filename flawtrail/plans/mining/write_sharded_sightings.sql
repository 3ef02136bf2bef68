SELECT coalesce(array_to_string(folders, '/'), 'unsharded') AS shard, count(*) AS mentions,
    count(DISTINCT reference) AS reference_count, count(DISTINCT hash) AS commit_count
FROM (SELECT *, {{shard_folders}} AS folders FROM {{commit_mentions}})
GROUP BY 1
