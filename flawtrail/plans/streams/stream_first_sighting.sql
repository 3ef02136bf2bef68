SELECT DISTINCT ON (reference) reference, repo_id, hash, author_date
FROM {{dated_mentions}}
ORDER BY author_date, hash, repo_id
