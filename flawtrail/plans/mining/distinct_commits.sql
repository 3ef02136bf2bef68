-- Each commit once, with its times as plain UTC timestamps.
SELECT DISTINCT ON (repo_id, hash) * REPLACE (
    timezone('UTC', author_date) AS author_date,
    timezone('UTC', committer_date) AS committer_date,
    timezone('UTC', exported_at) AS exported_at
)
FROM commits
