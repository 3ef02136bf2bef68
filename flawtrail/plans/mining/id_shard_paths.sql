WITH known AS (SELECT reference FROM {{commit_mentions}} UNION SELECT reference FROM stored_sightings)
SELECT reference, if(folders IS NULL, NULL, array_to_string(list_append(folders, reference), '/')) AS shard_path
FROM (SELECT reference, {{shard_folders}} AS folders FROM known WHERE reference IS NOT NULL)
