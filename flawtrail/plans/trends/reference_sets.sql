-- The sorted IDs of each repository.
SELECT repo_id, list(DISTINCT reference ORDER BY reference) AS ids FROM {{commit_mentions}} GROUP BY repo_id
